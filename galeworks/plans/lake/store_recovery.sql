-- uses: champion_lookup, batch_scoring
WITH artifacts AS (
    SELECT
        state, count(*) AS files, sum(octet_length(content)) AS bytes,
        arg_min(sha256(content), object_key) AS artifact_sha256
    FROM champion_lookup
    JOIN lake_objects ON starts_with(object_key, 'runs/' || run_id || '/')
    WHERE site = 'source' AND bucket = 'artifacts'
    GROUP BY state
), scores AS (
    SELECT state, count(*) AS items, sum(predicted_mw) AS total_mw FROM batch_scoring GROUP BY state
)
SELECT
    state, version, run_id, baseline_nmae_pct,
    coalesce(files, 0) AS artifact_count, coalesce(bytes, 0)::BIGINT AS artifact_bytes,
    artifact_sha256, coalesce(items, 0) AS scored_items, total_mw, files IS NOT NULL AS recovered
FROM champion_lookup LEFT JOIN artifacts USING (state) LEFT JOIN scores USING (state)
