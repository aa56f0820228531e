SELECT
    record_id, system_id, zone_id, received_at, date, rented_bike_count, hour::SMALLINT AS hour,
    temperature_c AS temperature, humidity_pct AS humidity, wind_speed_ms AS wind_speed,
    visibility_10m AS visibility, dew_point_temp_c AS dew_point_temp,
    solar_radiation_mj AS solar_radiation, rainfall_mm AS rainfall, snowfall_cm AS snowfall,
    regexp_replace(
        COLUMNS(['seasons', 'holiday', 'functioning_day']), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
    ),
    month(date)::TINYINT AS month, (isodow(date) - 1)::TINYINT AS day_of_week,
    (rainfall_mm > 0)::INT AS rain_binary, (snowfall_cm > 0)::INT AS snow_binary, remark
FROM judged_feed
WHERE len(rules) = 0
