WITH filled AS (
    SELECT obs_id, feature, if(median IS NULL, 0, coalesce(value, median)) AS value
    FROM numeric_features JOIN preprocessing_statistics USING (feature)
    UNION ALL
    SELECT * FROM stored_features WHERE feature IN ('rain_binary', 'snow_binary')
)
SELECT obs_id, sample, rented_bike_count, wide.* EXCLUDE (obs_id), holiday_term
FROM hash_split_table
JOIN holiday_terms USING (obs_id)
JOIN (
    PIVOT filled ON feature IN (
        'dew_point_temp', 'temperature', 'humidity', 'wind_speed', 'visibility', 'solar_radiation',
        'rain_binary', 'snow_binary',
        'hour_sin', 'hour_cos', 'month_sin', 'month_cos', 'day_of_week_sin', 'day_of_week_cos'
    ) USING first(value)
) AS wide USING (obs_id)
