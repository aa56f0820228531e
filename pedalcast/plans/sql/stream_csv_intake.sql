SELECT
    system_id, n_files, n_accepted, n_files - n_accepted AS n_refused,
    coalesce(n_rows, 0) AS n_rows, coalesce(total_rentals, 0)::BIGINT AS total_rentals,
    first_date, last_date
FROM (
    SELECT system_id, count(*) AS n_files, count(*) FILTER (verdict = 'ok') AS n_accepted
    FROM csv_file_verdicts
    GROUP BY system_id
)
LEFT JOIN (
    SELECT
        system_id, count(*) AS n_rows, sum(rented_bike_count) AS total_rentals,
        min(date) AS first_date, max(date) AS last_date
    FROM explore_and_clean_job
    GROUP BY system_id
) USING (system_id)
