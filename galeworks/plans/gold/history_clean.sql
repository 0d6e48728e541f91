WITH firsts AS (
    SELECT
        *,
        isfinite(capacidade_mw) AND capacidade_mw > 0 AS has_capacity,
        isfinite(wind_generation_mw) AND wind_generation_mw >= 0 AS has_generation
    FROM hourly_history
    QUALIFY row_number() OVER (PARTITION BY state, date ORDER BY row_id) = 1
)
SELECT
    state, date, row_id, temperature_2m, wind_speed_100m, wind_direction_100m,
    CASE WHEN has_capacity AND has_generation THEN wind_generation_mw END AS wind_generation_mw,
    CASE WHEN has_capacity THEN capacidade_mw END AS capacidade_mw,
    coalesce(has_capacity AND has_generation, false) AS truth_valid
FROM firsts
WHERE date = date_trunc('hour', date) AND temperature_2m BETWEEN -50 AND 60
    AND wind_speed_100m BETWEEN 0 AND 200 AND wind_direction_100m BETWEEN 0 AND 360
    AND isfinite(temperature_2m + wind_speed_100m + wind_direction_100m)
