WITH series AS (
    SELECT feature, value FROM history_numbers WHERE feature IN ('rainfall', 'snowfall') AND value > 0
), ranges AS (
    SELECT
        feature,
        min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
        max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM series
    GROUP BY feature
), counts AS (
    SELECT feature, least(floor((value - lo) * 20 / (hi - lo)), 19)::INT AS bin, count(*) AS n
    FROM series JOIN ranges USING (feature)
    GROUP BY ALL
)
SELECT
    feature, bin, lo + bin * (hi - lo) / 20 AS bin_lo, lo + (bin + 1) * (hi - lo) / 20 AS bin_hi,
    coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(20))::INT AS bin FROM ranges)
LEFT JOIN counts USING (feature, bin)
