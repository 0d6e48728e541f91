-- uses: observed_hours
SELECT
    state, hour(date)::INTEGER AS utc_hour, count(*) AS row_count,
    avg(wind_speed_100m) AS mean_wind_speed, avg(mw) AS mean_generation_mw,
    (row_number() OVER (PARTITION BY state ORDER BY round(avg(mw), 6) DESC, utc_hour))::INTEGER
        AS generation_rank
FROM observed_hours
GROUP BY state, utc_hour
