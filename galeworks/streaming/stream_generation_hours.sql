-- uses: generation_hour_quality, generation_extract
SELECT state, date, total_records, missing_records, wind_generation_mw
FROM generation_hour_quality LEFT JOIN generation_extract USING (state, date)
