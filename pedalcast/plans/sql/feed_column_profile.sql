SELECT
    column_name,
    list_position((SELECT list(column_name) FROM (DESCRIBE rental_feed)), column_name) AS column_no,
    CASE column_type WHEN 'VARCHAR' THEN 'text' WHEN 'TIMESTAMP' THEN 'time' ELSE 'number' END AS kind,
    count(*) AS n_rows,
    count(value) FILTER (column_type <> 'DOUBLE' OR value NOT LIKE '%nan') AS n_present,
    count(*) - count(value) AS n_null,
    count(*) FILTER (column_type = 'DOUBLE' AND value LIKE '%nan') AS n_nan,
    count(*) FILTER (column_type = 'DOUBLE' AND value LIKE '%inf') AS n_infinite
FROM (SELECT COLUMNS(*)::TEXT FROM rental_feed) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
JOIN (DESCRIBE rental_feed) USING (column_name)
GROUP BY column_name, column_type
