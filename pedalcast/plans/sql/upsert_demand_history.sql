SELECT
    zone_id, system_id, source_id, date, rented_bike_count, hour, temperature, humidity,
    wind_speed, visibility, dew_point_temp, solar_radiation, rainfall, snowfall,
    seasons, holiday, functioning_day,
    CASE count(received_at) OVER versions
        WHEN 0 THEN 'kept' WHEN count(*) OVER versions THEN 'inserted' ELSE 'updated'
    END AS outcome
FROM (
    SELECT *, obs_id AS source_id FROM finite_history
    UNION ALL BY NAME
    SELECT *, record_id AS source_id FROM clean_rental_feed
)
WINDOW versions AS (PARTITION BY zone_id, date, hour)
QUALIFY row_number() OVER (versions ORDER BY received_at DESC NULLS LAST, source_id DESC) = 1
