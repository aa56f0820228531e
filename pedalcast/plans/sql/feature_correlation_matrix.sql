SELECT
    a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n,
    CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
        AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
        THEN corr(a.value, b.value)
    END AS correlation
FROM history_numbers AS a
JOIN history_numbers AS b USING (obs_id)
WHERE a.kind <> 'count' AND b.kind <> 'count'
GROUP BY a.feature, b.feature
