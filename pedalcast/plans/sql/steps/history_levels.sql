-- One row per observation and calendar or label column that has a level.
SELECT *
FROM (
    SELECT
        rented_bike_count,
        unnest(['month', 'hour', 'day_of_week', 'seasons', 'holiday', 'functioning_day']) AS feature,
        unnest([month::TEXT, hour::TEXT, day_of_week::TEXT, seasons, holiday, functioning_day]) AS level
    FROM finite_history
)
WHERE level IS NOT NULL
