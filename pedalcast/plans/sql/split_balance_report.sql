SELECT
    system_id, sample, count(*) AS n, count(DISTINCT (date, hour)) AS n_hours,
    count(*) / sum(count(*)) OVER (PARTITION BY system_id) AS proportion,
    avg(rented_bike_count) AS mean_count, avg((rented_bike_count = 0)::INT) AS zero_share,
    avg(temperature) AS mean_temperature, avg(rain_binary) AS rain_share, avg(snow_binary) AS snow_share
FROM hash_split_table
GROUP BY system_id, sample
