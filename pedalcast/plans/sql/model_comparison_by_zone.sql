WITH latest AS (
    SELECT *
    FROM forecast_errors
    QUALIFY row_number() OVER (
        PARTITION BY model, zone_id, date, hour ORDER BY logged_at DESC, forecast_id DESC
    ) = 1
)
SELECT
    zone_id, count(*) AS n_hours,
    avg(glm.deviance) AS glm_deviance, avg(trees.deviance) AS trees_deviance,
    avg(abs(glm.error)) AS glm_mae, avg(abs(trees.error)) AS trees_mae,
    if(glm_deviance - trees_deviance > 1e-9, 'trees', 'glm') AS winner
FROM latest AS glm
JOIN latest AS trees USING (zone_id, date, hour)
WHERE glm.model = 'glm' AND trees.model = 'trees' AND glm.usable AND trees.usable
GROUP BY zone_id
