-- The model versions that name only features that are still derived.
SELECT *
FROM model_versions
WHERE list_has_all([
    'temperature_2m', 'wind_speed_100m', 'wind_direction_100m', 'wind_temp_ratio',
    'hour_sin', 'hour_cos', 'month_sin', 'month_cos', 'wind_speed_roll_mean_3h'
], feature_names)
