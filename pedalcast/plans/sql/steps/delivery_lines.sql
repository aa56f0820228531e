-- Every non-empty line of every delivery as a list of fields; the header is line 0.
SELECT
    file_id,
    line_no,
    list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    ) AS fields
FROM (
    SELECT file_id, unnest(lines) AS line, unnest(range(len(lines))) AS line_no
    FROM (
        SELECT
            file_id,
            list_filter(
                regexp_split_to_array(
                    array_to_string(list_transform(
                        regexp_extract_all(hex(csv_bytes), '..'), lambda byte: chr(('0x' || byte)::INT)
                    ), ''),
                    '\r?\n'
                ),
                lambda line: line <> ''
            ) AS lines
        FROM rental_files
    )
)
