-- uses: champion_predictions
SELECT
    state, date, local_day, version AS model_version, run_id AS model_run_id, capacidade_mw,
    predicted_fc * capacidade_mw AS predicted_mw, target_fc IS NOT NULL AS truth_valid,
    wind_generation_mw AS observed_mw, error_mw, abs(error_mw) AS absolute_error_mw
FROM champion_predictions
WHERE local_month = '2026-09'
