WITH points AS (
    SELECT feature, value AS x, demand AS y
    FROM history_numbers
    WHERE kind = 'measure' AND value IS NOT NULL
), ranges AS (
    SELECT
        feature,
        min(x) - if(min(x) = max(x), 0.5, 0) AS x_lo, max(x) + if(min(x) = max(x), 0.5, 0) AS x_hi,
        min(y) - if(min(y) = max(y), 0.5, 0) AS y_lo, max(y) + if(min(y) = max(y), 0.5, 0) AS y_hi
    FROM points
    GROUP BY feature
)
SELECT
    feature,
    least(floor((x - x_lo) * 30 / (x_hi - x_lo)), 29)::INT AS x_bin,
    least(floor((y - y_lo) * 50 / (y_hi - y_lo)), 49)::INT AS y_bin,
    count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y
FROM points JOIN ranges USING (feature)
GROUP BY ALL
