SELECT
    system_id, received_at::DATE AS received_date, count(*) AS n_rows,
    count(*) FILTER (len(rules) = 0) AS n_valid,
    count(*) FILTER (rules[1] = 'date') AS n_bad_date,
    count(*) FILTER (rules[1] = 'hour') AS n_bad_hour,
    count(*) FILTER (rules[1] = 'negative_count') AS n_negative_count,
    count(*) FILTER (rules[1] = 'missing_number') AS n_missing_number
FROM judged_feed
GROUP BY ALL
