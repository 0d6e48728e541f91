WITH entries AS (
    SELECT
        forecast_id, state, issued_at,
        generate_subscripts(hourly.time, 1) AS place, unnest(hourly.time) AS written,
        unnest(hourly.temperature_2m) AS temperature, unnest(hourly.wind_speed_100m) AS speed,
        unnest(hourly.wind_direction_100m) AS direction
    FROM forecast_responses
    WHERE len(hourly.time) = len(hourly.temperature_2m)
        AND len(hourly.time) = len(hourly.wind_speed_100m)
        AND len(hourly.time) = len(hourly.wind_direction_100m)
), usable AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d') THEN
            timezone('UTC', timezone('America/Sao_Paulo', try_strptime(written, '%Y-%m-%dT%H:%M')))
        END AS date
    FROM entries
    QUALIFY bool_and(date IS NOT NULL) OVER (PARTITION BY forecast_id)
)
SELECT
    forecast_id,
    (row_number() OVER (PARTITION BY forecast_id ORDER BY place))::INTEGER AS lead_no,
    state, issued_at, date,
    CASE WHEN isfinite(temperature) THEN temperature END AS temperature_2m,
    CASE WHEN isfinite(speed) THEN speed END AS wind_speed_100m,
    CASE WHEN isfinite(direction) THEN direction END AS wind_direction_100m
FROM usable
WHERE date >= issued_at
QUALIFY lead_no <= 24
