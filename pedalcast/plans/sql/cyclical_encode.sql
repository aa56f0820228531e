SELECT obs_id, hour, month, day_of_week, COLUMNS('_sin$|_cos$')
FROM finite_history
JOIN (
    PIVOT (SELECT * FROM stored_features)
    ON feature IN ('hour_sin', 'hour_cos', 'month_sin', 'month_cos', 'day_of_week_sin', 'day_of_week_cos')
    USING first(value)
) USING (obs_id)
