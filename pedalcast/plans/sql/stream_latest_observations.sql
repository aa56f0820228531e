SELECT
    zone_id, date, hour, record_id, system_id, received_at, rented_bike_count, temperature,
    humidity, wind_speed, visibility, dew_point_temp, solar_radiation, rainfall, snowfall,
    seasons, holiday, functioning_day, count(*) OVER versions AS n_versions
FROM stream_clean_feed
WINDOW versions AS (PARTITION BY zone_id, date, hour)
QUALIFY row_number() OVER (versions ORDER BY received_at DESC, record_id DESC) = 1
