-- uses: champion_predictions
SELECT
    state, local_day, count(*) AS weather_hours, count(target_fc) AS valid_hours,
    avg(error_mw) AS bias_mw, avg(abs(error_mw)) AS mae_mw,
    100 * mae_mw / max(capacidade_mw) FILTER (target_fc IS NOT NULL) AS nmae_pct
FROM champion_predictions
WHERE training_end IS NULL OR date > training_end
GROUP BY state, local_day
