-- uses: history_clean
SELECT
    state, date, wind_speed_100m, (count(*) OVER recent)::INTEGER AS window_rows,
    avg(wind_speed_100m) OVER recent AS wind_speed_roll_mean_3h
FROM history_clean
WINDOW recent AS (PARTITION BY state ORDER BY date RANGE INTERVAL 2 HOUR PRECEDING)
