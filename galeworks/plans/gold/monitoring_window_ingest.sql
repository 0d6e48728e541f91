-- uses: generation_extract, weather_extract, history_clean, valid_checkpoints
WITH hours AS (
    SELECT state, date, temperature_2m, wind_speed_100m, wind_direction_100m, false AS is_context
    FROM weather_extract
    WHERE date >= '2026-10-01 03:00:00' AND date < '2026-10-05 03:00:00'
    UNION ALL
    SELECT state, date, temperature_2m, wind_speed_100m, wind_direction_100m, true
    FROM history_clean
    WHERE date IN ('2026-10-01 01:00:00', '2026-10-01 02:00:00')
), accepted AS (
    SELECT h.*, capacity_mw AS capacidade_mw
    FROM hours h
    ASOF LEFT JOIN valid_checkpoints c ON h.state = c.state AND date >= available_from
    QUALIFY count(*) FILTER (is_context) OVER (PARTITION BY h.state) = 2
        AND bool_and(capacity_mw IS NOT NULL) OVER (PARTITION BY h.state)
)
SELECT
    state, date, temperature_2m, wind_speed_100m, wind_direction_100m,
    wind_generation_mw, capacidade_mw,
    CASE WHEN wind_generation_mw IS NOT NULL
         THEN least(wind_generation_mw / capacidade_mw, 1) END AS target_fc,
    wind_speed_100m / nullif(temperature_2m + 0.1, 0) AS wind_temp_ratio,
    sin(2 * pi() * hour(date) / 24) AS hour_sin, cos(2 * pi() * hour(date) / 24) AS hour_cos,
    sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
    avg(wind_speed_100m) OVER (
        PARTITION BY state ORDER BY date RANGE INTERVAL 10799 SECOND PRECEDING
    ) AS wind_speed_roll_mean_3h
FROM accepted LEFT JOIN generation_extract USING (state, date)
QUALIFY wind_temp_ratio IS NOT NULL AND NOT is_context
