-- What each stored tree contributes for each observation, by walking it from the root.
WITH RECURSIVE walk AS (
    SELECT obs_id, unnest((SELECT list(DISTINCT tree_no) FROM tree_nodes)) AS tree_no, 1::BIGINT AS node_no
    FROM hourly_demand
    UNION ALL
    SELECT obs_id, tree_no, 2 * node_no + (NOT coalesce(value <= threshold, missing_left))::INT
    FROM walk
    JOIN (SELECT * FROM tree_nodes WHERE feature IS NOT NULL) USING (tree_no, node_no)
    LEFT JOIN stored_features USING (obs_id, feature)
)
SELECT obs_id, tree_no, coalesce(leaf_value, 0) AS leaf_value
FROM walk
LEFT JOIN tree_nodes USING (tree_no, node_no)
WHERE feature IS NULL
