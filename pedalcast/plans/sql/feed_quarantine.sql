SELECT
    record_id, system_id, zone_id, date_text, hour, rented_bike_count,
    rules[1] AS first_rule, array_to_string(rules, '|') AS all_rules, count(*) AS n_copies
FROM judged_feed
WHERE len(rules) > 0
GROUP BY ALL
