SELECT
    model, seasons, rain_binary, snow_binary, count(*) AS n,
    avg(deviance) AS tweedie_deviance, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
    CASE
        WHEN count(y) < 2 THEN NULL
        WHEN min(y) = max(y) THEN (mae = 0)::DOUBLE
        ELSE 1 - avg(error * error) / var_pop(y)
    END AS r2
FROM hash_split_table
JOIN (
    SELECT
        model, obs_id, actual AS y, predicted - actual AS error,
        4 * pow(sqrt(abs(actual)) - sqrt(predicted), 2) / sqrt(predicted) AS deviance
    FROM (SELECT 'glm' AS model, * FROM score_stored_glm UNION ALL SELECT 'trees', * FROM score_stored_trees)
) USING (obs_id)
WHERE sample = 'validation' AND seasons IS NOT NULL
GROUP BY model, seasons, rain_binary, snow_binary
