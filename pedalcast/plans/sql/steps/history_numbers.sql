-- One row per observation and numeric column; missing values are null.
SELECT
    obs_id, system_id, functioning_day, rented_bike_count::DOUBLE AS demand,
    unnest([
        'rented_bike_count', 'temperature', 'humidity', 'wind_speed', 'visibility',
        'dew_point_temp', 'solar_radiation', 'rainfall', 'snowfall',
        'hour', 'month', 'day_of_week', 'rain_binary', 'snow_binary'
    ]) AS feature,
    unnest([
        'count', 'measure', 'measure', 'measure', 'measure',
        'measure', 'measure', 'measure', 'measure',
        'calendar', 'calendar', 'calendar', 'flag', 'flag'
    ]) AS kind,
    unnest([
        rented_bike_count, temperature, humidity, wind_speed, visibility,
        dew_point_temp, solar_radiation, rainfall, snowfall,
        hour, month, day_of_week, rain_binary, snow_binary
    ]::DOUBLE[]) AS value
FROM finite_history
