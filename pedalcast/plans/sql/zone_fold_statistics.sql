SELECT
    fold, feature,
    count(value) FILTER (is_used) AS n_present,
    count(*) FILTER (is_used AND value IS NULL) AS n_missing,
    median,
    avg(coalesce(value, median)) FILTER (is_used) AS mean,
    stddev_pop(coalesce(value, median)) FILTER (is_used) AS std
FROM (
    SELECT *, median(value) FILTER (is_used) OVER (PARTITION BY fold, feature) AS median
    FROM (
        SELECT *, fold <> own_fold AS is_used
        FROM (
            SELECT feature, value, bucket % 5 AS own_fold, unnest(range(5))::INT AS fold
            FROM numeric_features JOIN hash_split_by_zone USING (obs_id)
            WHERE numeric_features.sample = 'train'
        )
    )
)
GROUP BY fold, feature, median
