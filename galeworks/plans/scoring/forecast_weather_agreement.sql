-- uses: forecast_next_24h, history_clean
SELECT
    state, count(*) AS pair_count,
    sum(f.wind_speed_100m) / nullif(sum(h.wind_speed_100m), 0) AS speed_ratio,
    avg(abs(f.wind_speed_100m - h.wind_speed_100m)) AS speed_mae,
    avg(abs(f.temperature_2m - h.temperature_2m)) AS temperature_mae,
    avg(least(
        abs(f.wind_direction_100m - h.wind_direction_100m) % 360,
        360 - abs(f.wind_direction_100m - h.wind_direction_100m) % 360
    )) AS direction_mae
FROM forecast_next_24h f JOIN history_clean h USING (state, date)
WHERE f.wind_speed_100m IS NOT NULL AND f.wind_direction_100m IS NOT NULL
    AND f.temperature_2m IS NOT NULL
GROUP BY state
