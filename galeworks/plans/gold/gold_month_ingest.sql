-- uses: generation_extract, weather_extract, capacity_asof
WITH paired AS (
    SELECT *
    FROM generation_extract
    JOIN weather_extract USING (state, date)
    JOIN capacity_asof USING (state, date)
    WHERE date >= '2026-11-01 03:00:00' AND date < '2026-12-01 03:00:00'
        AND state IN (SELECT state FROM generation_extract WHERE date = '2026-12-01 02:00:00')
    QUALIFY bool_and(covered) OVER (PARTITION BY state)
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
FROM paired
QUALIFY wind_temp_ratio IS NOT NULL
