-- uses: day_ahead_forecast
SELECT
    forecast_id, state, count(*) AS forecast_hours, sum(predicted_mw) / 1000 AS energy_gwh,
    100 * avg(predicted_fc) AS mean_fc_pct, max(predicted_mw) AS peak_mw,
    avg(wind_speed_100m) AS mean_wind_speed
FROM day_ahead_forecast
GROUP BY forecast_id, state
