-- uses: weather_instants
SELECT *
FROM weather_instants
QUALIFY row_number() OVER (PARTITION BY state, date ORDER BY response_id) = 1
