-- What each stored term adds to the logarithm of each observation's prediction.
SELECT
    obs_id, feature,
    coalesce(if(feature = 'intercept', 1, value), fill_value) AS filled,
    coefficient / if(spread = 0, 1, spread) AS slope,
    slope * (filled - center) AS effect
FROM (SELECT obs_id, unnest((SELECT list(feature) FROM glm_terms)) AS feature FROM hourly_demand)
JOIN glm_terms USING (feature)
LEFT JOIN stored_features USING (obs_id, feature)
