SELECT
    model, family, power, count(deviance) AS n, count(*) - count(deviance) AS n_outside,
    avg(deviance) AS mean_deviance
FROM (
    SELECT
        model,
        unnest(['normal', 'poisson', 'compound', 'gamma']) AS family,
        unnest([0, 1, 1.5, 2]::DOUBLE[]) AS power,
        unnest([
            CASE WHEN isfinite(predicted) THEN pow(actual - predicted, 2) END,
            2 * (CASE WHEN y > 0 THEN y * ln(y / m) ELSE 0 END - y + m),
            deviance,
            CASE WHEN y > 0 THEN 2 * (ln(m / y) + y / m - 1) END
        ]) AS deviance
    FROM forecast_errors
)
GROUP BY model, family, power
