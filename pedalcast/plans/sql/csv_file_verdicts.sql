WITH flagged AS (
    SELECT
        file_id, row_no,
        list_filter([
            if(rented_bike_count IS NULL, 'rented_bike_count', NULL),
            if(temperature IS NULL, 'temperature', NULL), if(humidity IS NULL, 'humidity', NULL),
            if(wind_speed IS NULL, 'wind_speed', NULL), if(visibility IS NULL, 'visibility', NULL),
            if(dew_point_temp IS NULL, 'dew_point_temp', NULL),
            if(solar_radiation IS NULL, 'solar_radiation', NULL),
            if(rainfall IS NULL, 'rainfall', NULL), if(snowfall IS NULL, 'snowfall', NULL)
        ], lambda name: name IS NOT NULL) AS gaps,
        CASE
            WHEN try_strptime(date_text, '%d/%m/%Y') IS NULL OR date_text LIKE '%/0000'
                OR NOT regexp_full_match(date_text, '\d{1,2}/\d{1,2}/\d{4}') THEN 1
            WHEN hour IS NULL OR hour NOT BETWEEN 0 AND 23 THEN 2
            WHEN rented_bike_count < 0 THEN 3
            WHEN len(gaps) > 0 THEN 4
        END AS rule_no
    FROM read_rental_csv
), judged AS (
    SELECT
        file_id, count(*) AS n_rows, min(rule_no) AS rule_no,
        count(*) FILTER (is_first) AS n_bad, min(row_no) FILTER (is_first) AS first_bad_row,
        array_to_string(list_sort(list_distinct(flatten(list(gaps)))), '|') AS gaps
    FROM (SELECT *, rule_no = min(rule_no) OVER (PARTITION BY file_id) AS is_first FROM flagged)
    GROUP BY file_id
)
SELECT
    file_id, system_id, coalesce(n_rows, 0) AS n_rows,
    if(
        list_has_all(header, required),
        coalesce(['date', 'hour', 'negative_count', 'missing_number'][rule_no], 'ok'), 'columns'
    ) AS verdict,
    coalesce(n_bad, 0) AS n_bad, first_bad_row, if(rule_no = 4, gaps, NULL) AS null_columns
FROM delivery_headers
LEFT JOIN judged USING (file_id)
