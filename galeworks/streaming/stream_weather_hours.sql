-- uses: weather_instants
SELECT *, count(*) OVER (PARTITION BY state, date) AS response_count
FROM weather_instants
QUALIFY response_id = min(response_id) OVER (PARTITION BY state, date)
