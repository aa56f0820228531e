SELECT
    system_id, zone_id, min(date) AS first_date, max(date) AS last_date,
    sum(n)::BIGINT AS n_rows, count(*) AS n_hours, count(*) FILTER (n > 1) AS n_repeated_hours,
    24 * (last_date - first_date + 1) - n_hours AS n_missing_hours,
    count(DISTINCT date) FILTER (hours_that_day = 24) AS n_complete_days
FROM (
    SELECT
        system_id, zone_id, date, count(*) AS n,
        count(*) OVER (PARTITION BY system_id, zone_id, date) AS hours_that_day
    FROM hourly_demand
    WHERE hour BETWEEN 0 AND 23
    GROUP BY system_id, zone_id, date, hour
)
GROUP BY system_id, zone_id
