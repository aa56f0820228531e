WITH points AS (
    SELECT model, actual::DOUBLE AS y, predicted AS m
    FROM forecast_log
    WHERE actual IS NOT NULL AND isfinite(predicted)
), ranges AS (
    SELECT
        model, min(least(y, m)) AS low, max(greatest(y, m)) AS high,
        low - if(low = high, 0.5, 0) AS lo, high + if(low = high, 0.5, 0) AS hi
    FROM points
    GROUP BY model
)
SELECT
    model,
    least(floor((y - lo) * 50 / (hi - lo)), 49)::INT AS actual_bin,
    least(floor((m - lo) * 50 / (hi - lo)), 49)::INT AS predicted_bin,
    count(*) AS n, lo, hi
FROM points JOIN ranges USING (model)
GROUP BY ALL
