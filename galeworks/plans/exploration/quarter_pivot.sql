-- uses: observed_hours
SELECT
    state, year(date)::INTEGER AS utc_year,
    avg(mw) FILTER (quarter(date) = 1) AS mean_q1,
    avg(mw) FILTER (quarter(date) = 2) AS mean_q2,
    avg(mw) FILTER (quarter(date) = 3) AS mean_q3,
    avg(mw) FILTER (quarter(date) = 4) AS mean_q4,
    stddev_samp(mw) FILTER (quarter(date) = 1) AS std_q1,
    stddev_samp(mw) FILTER (quarter(date) = 2) AS std_q2,
    stddev_samp(mw) FILTER (quarter(date) = 3) AS std_q3,
    stddev_samp(mw) FILTER (quarter(date) = 4) AS std_q4
FROM observed_hours
GROUP BY state, utc_year
