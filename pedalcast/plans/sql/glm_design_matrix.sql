WITH scaled AS (
    SELECT obs_id, feature, coalesce((coalesce(value, median) - mean) / scale, 0) AS value
    FROM numeric_features JOIN preprocessing_statistics USING (feature)
)
SELECT
    obs_id, sample, rented_bike_count, wide.* EXCLUDE (obs_id),
    (rain_binary * (SELECT count(*) FROM one_hot_vocabulary WHERE term = 'rain_binary_1'))::DOUBLE AS rain_binary_1,
    (snow_binary * (SELECT count(*) FROM one_hot_vocabulary WHERE term = 'snow_binary_1'))::DOUBLE AS snow_binary_1,
    holiday_term
FROM hash_split_table
JOIN holiday_terms USING (obs_id)
JOIN (
    PIVOT scaled ON feature IN (
        'dew_point_temp', 'temperature', 'humidity', 'wind_speed', 'visibility', 'solar_radiation',
        'hour_sin', 'hour_cos', 'month_sin', 'month_cos', 'day_of_week_sin', 'day_of_week_cos'
    ) USING first(value)
) AS wide USING (obs_id)
