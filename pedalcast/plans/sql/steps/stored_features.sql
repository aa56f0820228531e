-- One row per observation and feature that a stored model can name; missing values are null.
SELECT obs_id, feature, if(abs(value) < 1e-12, 0, value) AS value
FROM (
    SELECT
        obs_id,
        unnest([
            'dew_point_temp', 'temperature', 'humidity', 'wind_speed', 'visibility',
            'solar_radiation', 'hour_sin', 'hour_cos', 'month_sin', 'month_cos',
            'day_of_week_sin', 'day_of_week_cos', 'rain_binary', 'snow_binary', 'holiday_No Holiday'
        ]) AS feature,
        unnest([
            dew_point_temp, temperature, humidity, wind_speed, visibility, solar_radiation,
            sin(2 * pi() * hour / 24), cos(2 * pi() * hour / 24),
            sin(2 * pi() * month / 12), cos(2 * pi() * month / 12),
            sin(2 * pi() * day_of_week / 7), cos(2 * pi() * day_of_week / 7),
            rain_binary, snow_binary, (holiday = 'No Holiday')::INT
        ]) AS value
    FROM finite_history
)
