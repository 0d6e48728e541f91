-- uses: model_predictions
SELECT
    state, version,
    count(*) AS oot_rows,
    avg(abs(error_mw) ORDER BY date) AS mae_mw,
    100 * mae_mw / max(capacidade_mw) AS nmae_pct,
    100 * avg(abs(predicted_fc - target_fc)) AS mae_fc_pct,
    CASE WHEN min(target_fc) < max(target_fc)
         THEN 1 - avg(pow(predicted_fc - target_fc, 2)) / var_pop(target_fc)
         WHEN bool_and(predicted_fc = target_fc) THEN 1
         ELSE 0 END AS r2
FROM model_predictions
WHERE local_month = '2026-08' AND target_fc IS NOT NULL
GROUP BY state, version
