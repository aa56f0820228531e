SELECT
    system_id, feature, count(value) AS n,
    CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT demand) FILTER (value IS NOT NULL) > 1
        THEN corr(value, demand)
    END AS correlation
FROM history_numbers
WHERE kind = 'measure' AND functioning_day = 'Yes'
GROUP BY system_id, feature
