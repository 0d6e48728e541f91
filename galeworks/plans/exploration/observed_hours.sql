-- The clean hours that have valid truth.
-- uses: history_clean
SELECT *, wind_generation_mw AS mw FROM history_clean WHERE truth_valid
