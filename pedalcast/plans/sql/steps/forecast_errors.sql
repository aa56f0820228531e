-- The forecast log with y, error and deviance, which are null where a row cannot be scored.
SELECT *, m - y AS error, 4 * pow(sqrt(y) - sqrt(m), 2) / sqrt(m) AS deviance
FROM (
    SELECT
        *,
        actual >= 0 AND isfinite(predicted) AND predicted > 0 AS usable,
        if(usable, actual::DOUBLE, NULL) AS y,
        if(usable, predicted, NULL) AS m
    FROM forecast_log
)
