SELECT
    state, column_name,
    count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_values,
    count(*) FILTER (NOT isfinite(value)) AS non_finite_values,
    count(*) FILTER (isfinite(value) AND value < low) AS below_range,
    count(*) FILTER (isfinite(value) AND value > high) AS above_range,
    min(row_id) FILTER (value IS NULL OR isnan(value) OR value NOT BETWEEN low AND high)
        AS first_bad_row_id
FROM hourly_history
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    temperature_2m, wind_speed_100m, wind_direction_100m, wind_generation_mw
))
JOIN (
    VALUES ('temperature_2m', -50, 60), ('wind_speed_100m', 0, 200),
           ('wind_direction_100m', 0, 360), ('wind_generation_mw', 0, 30000)
) AS limits (column_name, low, high) USING (column_name)
GROUP BY state, column_name
