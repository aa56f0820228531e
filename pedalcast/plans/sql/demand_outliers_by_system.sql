SELECT
    obs_id, system_id, zone_id, date, hour, rented_bike_count,
    if(rented_bike_count < lower, 'low', 'high') AS side,
    if(rented_bike_count < lower, lower, upper) AS fence
FROM hourly_demand
JOIN (
    SELECT
        system_id,
        quantile_cont(rented_bike_count, 0.25) AS q1, quantile_cont(rented_bike_count, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
    FROM hourly_demand
    GROUP BY system_id
) USING (system_id)
WHERE rented_bike_count NOT BETWEEN lower AND upper
