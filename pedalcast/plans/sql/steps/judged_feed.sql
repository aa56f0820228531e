-- Every feed row with its parsed date and the list of rules that it breaks.
SELECT
    *,
    list_filter([
        if(date IS NULL, 'date', NULL),
        if(hour BETWEEN 0 AND 23, NULL, 'hour'),
        if(rented_bike_count < 0, 'negative_count', NULL),
        if(
            len(list_filter([
                rented_bike_count, temperature_c, humidity_pct, wind_speed_ms, visibility_10m,
                dew_point_temp_c, solar_radiation_mj, rainfall_mm, snowfall_cm
            ], lambda number: isfinite(number))) < 9,
            'missing_number', NULL
        )
    ], lambda rule: rule IS NOT NULL) AS rules
FROM (
    SELECT
        *,
        CASE WHEN regexp_full_match(date_text, '\d{1,2}/\d{1,2}/\d{4}') AND date_text NOT LIKE '%/0000'
            THEN try_strptime(date_text, '%d/%m/%Y')::DATE
        END AS date
    FROM rental_feed
)
