-- Every instant of every valid weather response.
-- uses: weather_response_checks
SELECT
    r.state,
    make_timestamp(unnest(range(time_start, time_end, step_seconds)) * 1000000) AS date,
    unnest(temperature_2m) AS temperature_2m,
    unnest(wind_speed_100m) AS wind_speed_100m,
    unnest(wind_direction_100m) AS wind_direction_100m,
    response_id
FROM weather_responses r
JOIN weather_response_checks USING (response_id)
WHERE status = 'OK'
