-- uses: hourly_comparison, daily_comparison, batch_monitoring
SELECT
    state, date, date - INTERVAL 3 HOUR AS local_time, local_day, h.model_version, model_run_id,
    predicted_mw, observed_mw, error_mw, d.status AS day_status, d.nmae_pct AS day_nmae_pct,
    drift_share, current_nmae_pct
FROM hourly_comparison h
JOIN daily_comparison d USING (state, local_day)
JOIN batch_monitoring USING (state)
