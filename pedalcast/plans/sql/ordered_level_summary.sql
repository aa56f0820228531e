SELECT feature, level, position::INT AS position, coalesce(n, 0) AS n, mean_count
FROM (
    SELECT feature, unnest(levels) AS level, generate_subscripts(levels, 1) AS position
    FROM (
        SELECT 'hour' AS feature, range(24)::TEXT[] AS levels
        UNION ALL SELECT 'day_of_week', range(7)::TEXT[]
        UNION ALL SELECT 'month', range(1, 13)::TEXT[]
        UNION ALL SELECT 'seasons', ['Spring', 'Summer', 'Autumn', 'Winter']
        UNION ALL SELECT 'functioning_day', ['Yes', 'No', 'Unknown']
        UNION ALL
        SELECT 'holiday', list_sort(list(DISTINCT holiday))
        FROM hourly_demand
        WHERE holiday IS NOT NULL
    )
)
LEFT JOIN mean_demand_by_level USING (feature, level)
