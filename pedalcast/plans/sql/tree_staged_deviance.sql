SELECT
    tree_no, sample, count(*) AS n,
    avg(4 * pow(sqrt(y) - sqrt(m), 2) / sqrt(m)) AS tweedie_deviance, avg(m) AS mean_prediction
FROM (
    SELECT
        tree_no, sample, rented_bike_count AS y,
        exp(sum(leaf_value) OVER (PARTITION BY obs_id ORDER BY tree_no)) AS m
    FROM hash_split_table JOIN reached_leaves USING (obs_id)
)
GROUP BY tree_no, sample
