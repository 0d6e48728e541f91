-- uses: champion_predictions
SELECT
    state, local_month, count(*) AS row_count, count(target_fc) AS evaluated_rows,
    CASE evaluated_rows WHEN row_count THEN 'AVAILABLE' WHEN 0 THEN 'UNAVAILABLE_GROUND_TRUTH'
         ELSE 'PARTIAL_GROUND_TRUTH' END AS truth_status,
    100 * avg(abs(error_mw)) / max(capacidade_mw) FILTER (target_fc IS NOT NULL) AS nmae_pct,
    nmae_pct - baseline_nmae_pct AS delta_nmae_pp,
    coalesce(delta_nmae_pp >= 2, false) AS performance_drift
FROM champion_predictions
WHERE training_end IS NULL OR date > training_end
GROUP BY state, local_month, baseline_nmae_pct
