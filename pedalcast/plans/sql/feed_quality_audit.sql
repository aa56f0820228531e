SELECT
    rule_no, ['date', 'hour', 'negative_count', 'missing_number'][rule_no] AS rule, column_name,
    count(*) AS n_rows, count(*) FILTER (passes IS NOT TRUE) AS n_bad,
    count(DISTINCT zone_id) FILTER (passes IS NOT TRUE) AS n_zones,
    min(record_id) FILTER (passes IS NOT TRUE) AS min_record_id
FROM (
    SELECT
        record_id, zone_id,
        unnest([1, 2, 3, 4, 4, 4, 4, 4, 4, 4, 4, 4]) AS rule_no,
        unnest([
            'date_text', 'hour', 'rented_bike_count', 'rented_bike_count', 'temperature_c',
            'humidity_pct', 'wind_speed_ms', 'visibility_10m', 'dew_point_temp_c',
            'solar_radiation_mj', 'rainfall_mm', 'snowfall_cm'
        ]) AS column_name,
        unnest([
            date IS NOT NULL, hour BETWEEN 0 AND 23, coalesce(rented_bike_count, 0) >= 0,
            rented_bike_count IS NOT NULL, isfinite(temperature_c), isfinite(humidity_pct),
            isfinite(wind_speed_ms), isfinite(visibility_10m), isfinite(dew_point_temp_c),
            isfinite(solar_radiation_mj), isfinite(rainfall_mm), isfinite(snowfall_cm)
        ]) AS passes
    FROM judged_feed
)
GROUP BY rule_no, column_name
