SELECT obs_id, system_id, zone_id, rented_bike_count AS actual, exp(coalesce(sum(effect), 0)) AS predicted
FROM hourly_demand
LEFT JOIN glm_effects USING (obs_id)
GROUP BY ALL
