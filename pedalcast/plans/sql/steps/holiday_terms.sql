-- The holiday indicator that each row of the split sets, if any.
SELECT obs_id, term AS holiday_term
FROM (
    SELECT
        obs_id,
        coalesce(
            holiday, (SELECT level FROM one_hot_vocabulary WHERE feature = 'holiday' AND is_fill)
        ) AS level
    FROM hash_split_table
)
LEFT JOIN (SELECT * FROM one_hot_vocabulary WHERE feature = 'holiday') USING (level)
