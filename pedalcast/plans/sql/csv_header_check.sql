SELECT
    file_id, file_name, len(header)::INT AS n_columns, len(missing)::INT AS n_missing,
    coalesce(array_to_string(list_sort(missing), '|'), '') AS missing_headers,
    coalesce(array_to_string(list_sort(list_distinct(extra)), '|'), '') AS extra_headers
FROM (
    SELECT
        *,
        list_filter(required, lambda name: NOT list_contains(header, name)) AS missing,
        list_filter(header, lambda name: name <> '' AND NOT list_contains(required, name)) AS extra
    FROM delivery_headers
)
