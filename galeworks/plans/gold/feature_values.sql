-- One row per state, hour and feature.
-- uses: local_features
SELECT state, date, local_day, local_month, feature, value
FROM local_features
UNPIVOT (value FOR feature IN (
    temperature_2m, wind_speed_100m, wind_direction_100m, wind_temp_ratio,
    hour_sin, hour_cos, month_sin, month_cos, wind_speed_roll_mean_3h
))
