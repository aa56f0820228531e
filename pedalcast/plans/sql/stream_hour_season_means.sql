SELECT system_id, hour, seasons, count(*) AS n, avg(rented_bike_count) AS mean_count
FROM stream_clean_feed
WHERE seasons IS NOT NULL
GROUP BY ALL
