SELECT
    feature, level, n_train, n_validation, role,
    if(role = 'encoded', feature || '_' || level, NULL) AS term, n_train > 0 AND place = 1 AS is_fill
FROM (
    SELECT
        *,
        CASE
            WHEN n_train = 0 THEN 'unseen'
            WHEN level = min(if(n_train > 0, level, NULL)) OVER (PARTITION BY feature) THEN 'reference'
            ELSE 'encoded'
        END AS role,
        row_number() OVER (PARTITION BY feature ORDER BY n_train DESC, level) AS place
    FROM (
        SELECT
            feature, level,
            count(*) FILTER (sample = 'train') AS n_train,
            count(*) FILTER (sample = 'validation') AS n_validation
        FROM (
            SELECT
                sample,
                unnest(['rain_binary', 'snow_binary', 'holiday']) AS feature,
                unnest([rain_binary::TEXT, snow_binary::TEXT, holiday]) AS level
            FROM hash_split_table
        )
        WHERE level IS NOT NULL
        GROUP BY feature, level
    )
)
