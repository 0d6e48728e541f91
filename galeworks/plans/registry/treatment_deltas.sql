-- uses: run_records_upsert
WITH runs AS (
    SELECT
        run_id,
        max(value_text) FILTER (kind = 'tag' AND name = 'experiment') AS experiment,
        max(value_text) FILTER (kind = 'tag' AND name = 'treatment') AS treatment,
        max(record_id) FILTER (kind = 'tag' AND name = 'treatment') AS tag_record,
        max(value_num) FILTER (kind = 'metric' AND name = 'oot_mae_mw') AS mae,
        max(value_num) FILTER (kind = 'metric' AND name = 'oot_nmae_pct') AS nmae,
        max(value_num) FILTER (kind = 'metric' AND name = 'oot_r2_score') AS r2,
        max(value_num) FILTER (kind = 'metric' AND name = 'train_rows') AS train_rows
    FROM run_records_upsert
    GROUP BY run_id
), baselines AS (
    SELECT *
    FROM runs
    WHERE treatment = 'expanding'
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY tag_record DESC) = 1
)
SELECT
    r.run_id, r.experiment, r.treatment, b.run_id AS baseline_run_id,
    r.mae - b.mae AS mae_delta_mw,
    100 * (r.mae - b.mae) / nullif(b.mae, 0) AS mae_delta_pct,
    r.nmae - b.nmae AS nmae_delta_pp,
    r.r2 - b.r2 AS r2_delta,
    100 * (1 - r.train_rows / nullif(b.train_rows, 0)) AS row_reduction_pct
FROM runs r
LEFT JOIN baselines b ON b.experiment = r.experiment
WHERE r.experiment IS NOT NULL AND r.treatment <> 'expanding'
