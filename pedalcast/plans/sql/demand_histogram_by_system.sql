WITH series AS (
    SELECT system_id, value FROM history_numbers WHERE kind = 'count'
), ranges AS (
    SELECT
        system_id,
        min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
        max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM series
    GROUP BY system_id
), counts AS (
    SELECT system_id, least(floor((value - lo) * 50 / (hi - lo)), 49)::INT AS bin, count(*) AS n
    FROM series JOIN ranges USING (system_id)
    GROUP BY ALL
)
SELECT
    system_id, bin, lo + bin * (hi - lo) / 50 AS bin_lo, lo + (bin + 1) * (hi - lo) / 50 AS bin_hi,
    coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges)
LEFT JOIN counts USING (system_id, bin)
