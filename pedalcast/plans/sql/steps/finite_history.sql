-- The history with only finite measures, its calendar columns and its flags.
SELECT
    *,
    month(date)::TINYINT AS month,
    (isodow(date) - 1)::TINYINT AS day_of_week,
    coalesce(rainfall > 0, false)::INT AS rain_binary,
    coalesce(snowfall > 0, false)::INT AS snow_binary
FROM (
    SELECT * REPLACE (
        if(isfinite(temperature), temperature, NULL) AS temperature,
        if(isfinite(humidity), humidity, NULL) AS humidity,
        if(isfinite(wind_speed), wind_speed, NULL) AS wind_speed,
        if(isfinite(visibility), visibility, NULL) AS visibility,
        if(isfinite(dew_point_temp), dew_point_temp, NULL) AS dew_point_temp,
        if(isfinite(solar_radiation), solar_radiation, NULL) AS solar_radiation,
        if(isfinite(rainfall), rainfall, NULL) AS rainfall,
        if(isfinite(snowfall), snowfall, NULL) AS snowfall
    )
    FROM hourly_demand
)
