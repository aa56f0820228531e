SELECT
    model, count(y) AS n, count(*) - count(y) AS n_skipped,
    avg(deviance) AS tweedie_deviance, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
    CASE
        WHEN count(y) < 2 THEN NULL
        WHEN min(y) = max(y) THEN (mae = 0)::DOUBLE
        ELSE 1 - avg(error * error) / var_pop(y)
    END AS r2
FROM forecast_errors
GROUP BY model
