-- uses: champion_predictions, batch_monitoring
WITH baselines AS (
    SELECT state, 100 * avg(abs(error_mw)) / max(capacidade_mw) AS baseline
    FROM champion_predictions
    WHERE local_month = '2026-08' AND target_fc IS NOT NULL
    GROUP BY state
)
SELECT
    state, local_day,
    CASE local_month WHEN '2026-08' THEN 'reference' ELSE 'current' END AS window_role,
    count(*) AS weather_hours, count(target_fc) AS valid_hours, avg(abs(error_mw)) AS mae_mw,
    max(capacidade_mw) FILTER (target_fc IS NOT NULL) AS max_capacity_mw,
    100 * mae_mw / max_capacity_mw AS nmae_pct,
    nmae_pct - baseline AS delta_vs_baseline_pp
FROM champion_predictions LEFT JOIN baselines USING (state)
WHERE local_month IN ('2026-08', '2026-09') AND state IN (SELECT state FROM batch_monitoring)
GROUP BY state, local_day, local_month, baseline
