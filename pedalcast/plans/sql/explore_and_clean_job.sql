SELECT
    file_id, row_no, system_id, zone_id, try_strptime(date_text, '%d/%m/%Y')::DATE AS date,
    rented_bike_count, hour::SMALLINT AS hour, temperature, humidity, wind_speed, visibility,
    dew_point_temp, solar_radiation, rainfall, snowfall,
    regexp_replace(
        COLUMNS(['seasons', 'holiday', 'functioning_day']), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
    ),
    month(date)::TINYINT AS month, (isodow(date) - 1)::TINYINT AS day_of_week,
    (rainfall > 0)::INT AS rain_binary, (snowfall > 0)::INT AS snow_binary, remark
FROM read_rental_csv
WHERE file_id IN (SELECT file_id FROM csv_file_verdicts WHERE verdict = 'ok')
