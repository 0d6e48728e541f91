-- uses: metric_resolution, scorable_models
WITH latest AS (
    SELECT state, version, set_at
    FROM alias_events
    WHERE alias = 'champion'
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY set_at DESC, event_id DESC) = 1
)
SELECT
    state, version, m.run_id, set_at, training_end, num_features,
    model_id IN (SELECT model_id FROM scorable_models) AS scorable,
    metric_value AS baseline_nmae_pct
FROM latest
JOIN model_versions m USING (state, version)
LEFT JOIN metric_resolution r ON r.run_id = m.run_id AND metric_name = 'oot_nmae_pct'
