-- uses: weather_extract, capacity_asof, generation_extract
SELECT
    state, date, wind_speed_100m, wind_generation_mw, capacidade_mw,
    CASE WHEN wind_generation_mw IS NOT NULL AND covered
         THEN least(wind_generation_mw / capacidade_mw, 1) END AS target_fc
FROM weather_extract
JOIN capacity_asof USING (state, date)
LEFT JOIN generation_extract USING (state, date)
