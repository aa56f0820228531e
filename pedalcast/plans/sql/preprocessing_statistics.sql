SELECT
    feature, count(value) AS n_present, count(*) - count(value) AS n_missing, median,
    avg(coalesce(value, median)) AS mean, stddev_pop(coalesce(value, median)) AS std,
    if(std < 1e-9, 1, std) AS scale
FROM (
    SELECT *, median(value) OVER (PARTITION BY feature) AS median
    FROM numeric_features
    WHERE sample = 'train'
)
GROUP BY feature, median
