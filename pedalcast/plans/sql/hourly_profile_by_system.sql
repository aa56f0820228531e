SELECT system_id, hour, count(*) AS n, avg(rented_bike_count) AS mean_count
FROM hourly_demand
GROUP BY system_id, hour
