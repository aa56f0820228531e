SELECT obs_id, system_id, zone_id, rented_bike_count AS actual, exp(coalesce(sum(leaf_value), 0)) AS predicted
FROM hourly_demand
LEFT JOIN reached_leaves USING (obs_id)
GROUP BY ALL
