-- Every delivery with its trimmed header names, beside the required ones.
SELECT
    file_id, system_id, zone_id, file_name,
    list_transform(
        coalesce(fields, []), lambda name: regexp_replace(name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    ) AS header,
    [
        'Date', 'Rented Bike Count', 'Hour', 'Temperature(°C)', 'Humidity(%)', 'Wind speed (m/s)',
        'Visibility (10m)', 'Dew point temperature(°C)', 'Solar Radiation (MJ/m2)', 'Rainfall(mm)',
        'Snowfall (cm)', 'Seasons', 'Holiday', 'Functioning Day'
    ] AS required
FROM rental_files
LEFT JOIN (SELECT * FROM delivery_lines WHERE line_no = 0) USING (file_id)
