-- The twelve numeric features of every row of the split.
SELECT obs_id, system_id, zone_id, sample, feature, value
FROM hash_split_table
JOIN stored_features USING (obs_id)
WHERE feature NOT IN ('rain_binary', 'snow_binary', 'holiday_No Holiday')
