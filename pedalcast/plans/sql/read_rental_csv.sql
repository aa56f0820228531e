SELECT
    file_id, line_no AS row_no, system_id, zone_id, texts[1] AS date_text,
    try_cast(integers[2] AS BIGINT) AS rented_bike_count, try_cast(integers[3] AS INT) AS hour,
    numbers[4] AS temperature, numbers[5] AS humidity, numbers[6] AS wind_speed,
    numbers[7] AS visibility, numbers[8] AS dew_point_temp, numbers[9] AS solar_radiation,
    numbers[10] AS rainfall, numbers[11] AS snowfall,
    texts[12] AS seasons, texts[13] AS holiday, texts[14] AS functioning_day, texts[15] AS remark
FROM (
    SELECT
        *,
        list_transform(texts, lambda t: if(regexp_full_match(t, ' *[+-]?\d+ *'), t, NULL)) AS integers,
        list_transform(texts, lambda t: if(
            regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(t AS DOUBLE)),
            try_cast(t AS DOUBLE), NULL
        )) AS numbers
    FROM (
        SELECT
            *,
            list_transform(
                required || ['Remark'], lambda name: nullif(fields[list_position(header, name)], '')
            ) AS texts
        FROM delivery_headers
        JOIN delivery_lines USING (file_id)
        WHERE line_no > 0 AND list_has_all(header, required)
    )
)
