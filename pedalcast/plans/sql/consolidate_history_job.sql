SELECT
    'history' AS source, obs_id AS source_id, system_id, zone_id, date, rented_bike_count, hour,
    temperature, humidity, wind_speed, visibility, dew_point_temp, solar_radiation, rainfall,
    snowfall, seasons, holiday, functioning_day
FROM finite_history
UNION ALL BY NAME
SELECT 'archive' AS source, archive_id AS source_id, * EXCLUDE (archive_id, month, day_of_week)
FROM load_archive_with_repairs
