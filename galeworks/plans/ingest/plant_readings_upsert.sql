-- uses: wind_readings
SELECT state, plant_code, date, generation_mw, published_at
FROM wind_readings
WHERE plant_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY state, plant_code, date ORDER BY published_at DESC, generation_mw DESC NULLS LAST
) = 1
