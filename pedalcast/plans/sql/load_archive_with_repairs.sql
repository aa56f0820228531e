SELECT
    archive_id, system_id, zone_id, try_cast(date_text AS DATE) AS date, rented_bike_count, hour,
    if(isfinite(temperature), temperature, NULL) AS temperature,
    if(isfinite(humidity), humidity, NULL) AS humidity,
    if(isfinite(wind_speed), wind_speed, NULL) AS wind_speed,
    if(isfinite(visibility), visibility, NULL) AS visibility,
    seasons, holiday, functioning_day,
    month(date)::TINYINT AS month, (isodow(date) - 1)::TINYINT AS day_of_week
FROM demand_archive
WHERE regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}( 00:00:00)?') AND year(date) > 0
