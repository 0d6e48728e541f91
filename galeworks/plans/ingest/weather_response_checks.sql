SELECT
    response_id, state,
    CASE WHEN step_seconds > 0 AND time_end > time_start
         THEN (time_end - time_start + step_seconds - 1) // step_seconds END AS expected_length,
    coalesce(len([x FOR x IN temperature_2m IF x IS NULL OR x NOT BETWEEN -50 AND 60]), 0)
    + coalesce(len([x FOR x IN wind_speed_100m IF x IS NULL OR x NOT BETWEEN 0 AND 200]), 0)
    + coalesce(len([x FOR x IN wind_direction_100m IF x IS NULL OR x NOT BETWEEN 0 AND 360]), 0)
        AS bad_values,
    CASE WHEN expected_length IS NULL THEN 'BAD_GRID'
         WHEN len(temperature_2m) IS DISTINCT FROM expected_length
           OR len(wind_speed_100m) IS DISTINCT FROM expected_length
           OR len(wind_direction_100m) IS DISTINCT FROM expected_length THEN 'BAD_LENGTH'
         WHEN bad_values > 0 THEN 'BAD_VALUE'
         ELSE 'OK' END AS status
FROM weather_responses
