-- uses: observed_hours
SELECT
    state, year(date)::INTEGER AS utc_year, month(date)::INTEGER AS utc_month,
    count(*) AS row_count, avg(mw) AS mean_generation_mw, utc_month BETWEEN 8 AND 11 AS windy_season
FROM observed_hours
GROUP BY state, utc_year, utc_month
