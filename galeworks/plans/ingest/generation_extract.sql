-- uses: wind_readings
SELECT state, date, sum(generation_mw) AS wind_generation_mw
FROM wind_readings
GROUP BY state, date
HAVING count(*) = count(generation_mw) AND sum(generation_mw) BETWEEN 0 AND 30000
