SELECT
    column_name, sum(n)::BIGINT AS n, count(value) AS n_distinct,
    first(value ORDER BY n DESC, value) AS top_value, nullif(max(n), 0) AS top_count
FROM (
    SELECT column_name, value, count(value) AS n
    FROM rental_feed UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (date_text, seasons, holiday, functioning_day, remark)
    )
    GROUP BY ALL
)
GROUP BY column_name
