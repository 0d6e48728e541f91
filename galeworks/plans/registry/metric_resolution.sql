-- uses: run_records_upsert
WITH wanted AS (
    SELECT run_id, unnest(['oot_mae_mw', 'oot_nmae_pct', 'oot_r2_score']) AS metric_name
    FROM (SELECT DISTINCT run_id FROM run_records)
)
SELECT
    w.run_id, metric_name,
    CASE WHEN bool_or(name = metric_name) THEN 'CANONICAL'
         WHEN count(name) = 1 THEN 'LEGACY'
         WHEN count(name) > 1 THEN 'AMBIGUOUS'
         ELSE 'MISSING' END AS resolution,
    CASE WHEN resolution <> 'AMBIGUOUS' THEN min(name) END AS source_name,
    CASE WHEN resolution <> 'AMBIGUOUS' THEN arg_min(value_num, name) END AS metric_value
FROM wanted w
LEFT JOIN run_records_upsert r
    ON r.run_id = w.run_id AND kind = 'metric' AND value_num IS NOT NULL
    AND regexp_replace(name, '_\d{4}$', '') = metric_name
GROUP BY w.run_id, metric_name
