-- uses: generation_extract, weather_extract, capacity_asof, closed_month_gate
WITH paired AS (
    SELECT *
    FROM generation_extract g
    JOIN weather_extract USING (state, date)
    JOIN capacity_asof USING (state, date)
    WHERE covered AND EXISTS (
        SELECT 1
        FROM closed_month_gate m
        WHERE m.state = g.state AND m.status = 'CLOSED'
            AND m.local_month = strftime(g.date - INTERVAL 3 HOUR, '%Y-%m')
    )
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
