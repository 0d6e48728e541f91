-- uses: hourly_comparison, champion_lookup, feature_drift_ks
WITH drift AS (
    SELECT state, avg(drifted::INTEGER) AS drift_share FROM feature_drift_ks GROUP BY state
)
SELECT
    state, model_version, count(*) AS current_rows,
    CASE current_rows WHEN 720 THEN 'COMPLETE_MONTH' ELSE 'PARTIAL_WINDOW' END AS window_status,
    drift_share, drift_share >= 0.5 AS data_drift,
    count(observed_mw) AS evaluated_rows,
    CASE evaluated_rows WHEN current_rows THEN 'AVAILABLE' WHEN 0 THEN 'UNAVAILABLE_GROUND_TRUTH'
         ELSE 'PARTIAL_GROUND_TRUTH' END AS truth_status,
    100 * avg(absolute_error_mw) / max(capacidade_mw) FILTER (truth_valid) AS current_nmae_pct,
    baseline_nmae_pct,
    coalesce(current_nmae_pct - baseline_nmae_pct >= 2, false) AS performance_drift,
    evaluated_rows = 720 AS training_eligible
FROM hourly_comparison JOIN champion_lookup USING (state) JOIN drift USING (state)
GROUP BY state, model_version, drift_share, baseline_nmae_pct, training_end
HAVING training_end IS NULL OR training_end < min(date)
