-- uses: wind_readings
SELECT
    state, date,
    count(*) AS total_records,
    count(generation_mw) AS valid_records,
    total_records - valid_records AS missing_records,
    missing_records = 0 AS complete
FROM wind_readings
GROUP BY state, date
