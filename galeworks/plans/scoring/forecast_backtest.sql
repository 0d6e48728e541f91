-- uses: day_ahead_forecast, history_clean
SELECT
    state, lead_no, count(*) AS forecast_count, count(wind_generation_mw) AS paired_count,
    avg(predicted_mw - wind_generation_mw) AS bias_mw,
    avg(abs(predicted_mw - wind_generation_mw)) AS mae_mw,
    100 * mae_mw / max(capacidade_mw) AS nmae_pct
FROM day_ahead_forecast
LEFT JOIN (SELECT * FROM history_clean WHERE truth_valid) USING (state, date)
GROUP BY state, lead_no
