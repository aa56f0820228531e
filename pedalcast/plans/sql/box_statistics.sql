SELECT
    feature, count(*) AS n, q1, median, q3,
    least(min(value) FILTER (value >= lower), q1) AS whisker_lo,
    greatest(max(value) FILTER (value <= upper), q3) AS whisker_hi,
    count(*) FILTER (value < lower) AS n_below, count(*) FILTER (value > upper) AS n_above
FROM history_numbers
JOIN (
    SELECT
        column_name AS feature, q1, median, q3,
        q1 - 1.5 * (q3 - q1) - 1e-9 AS lower, q3 + 1.5 * (q3 - q1) + 1e-9 AS upper
    FROM numeric_describe
) USING (feature)
WHERE feature <> 'hour' AND value IS NOT NULL
GROUP BY feature, q1, median, q3
