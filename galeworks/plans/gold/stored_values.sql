-- One row per stored row and measure; a value that isn't finite is null.
SELECT row_id, state, date, column_name, CASE WHEN isfinite(stored) THEN stored END AS value
FROM hourly_history
UNPIVOT INCLUDE NULLS (stored FOR column_name IN (
    temperature_2m, wind_speed_100m, wind_direction_100m,
    wind_generation_mw, capacidade_mw, target_fc
))
