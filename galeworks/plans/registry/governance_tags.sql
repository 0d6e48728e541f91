-- uses: quality_gate, local_features
WITH bounds AS (
    SELECT state, min(date) AS oot_start, max(date) AS oot_end
    FROM local_features
    WHERE local_month = '2026-08' AND target_fc IS NOT NULL
    GROUP BY state
), texts AS (
    SELECT
        g.state, 'true' AS event, 'same_oot_v1' AS policy_version, 'AUTOMATIC' AS decision_source,
        '2026-09-03T00:00:00+00:00' AS decided_at_utc,
        decision AS automatic_decision, decision AS final_decision, reason AS decision_reason,
        g.state AS model_name, 'champion' AS model_alias,
        champion_version AS previous_champion_version, k.run_id AS previous_champion_run_id,
        challenger_version, c.run_id AS challenger_run_id,
        k.num_features::VARCHAR AS champion_num_features,
        c.num_features::VARCHAR AS challenger_num_features,
        'oot_test_wind_energy_2026_08' AS oot_dataset, oot_rows::VARCHAR AS oot_rows,
        strftime(oot_start, '%Y-%m-%dT%H:%M:%S+00:00') AS oot_start_utc,
        strftime(oot_end, '%Y-%m-%dT%H:%M:%S+00:00') AS oot_end_utc
    FROM quality_gate g
    JOIN bounds b ON b.state = g.state
    JOIN model_versions c ON c.state = g.state AND c.version = challenger_version
    LEFT JOIN model_versions k ON k.state = g.state AND k.version = champion_version
), numbers AS (
    SELECT
        state,
        champion_mae_mw AS champion_mae_mw_same_oot,
        champion_nmae_pct AS champion_nmae_pct_same_oot,
        challenger_mae_mw AS challenger_mae_mw_same_oot,
        challenger_nmae_pct AS challenger_nmae_pct_same_oot,
        challenger_mae_mw - champion_mae_mw AS mae_delta_mw_same_oot,
        nmae_delta_pp AS nmae_delta_pp_same_oot,
        0.05::DOUBLE AS simplification_tolerance_pp
    FROM quality_gate
)
SELECT
    state, 'governance_' || name AS tag_name,
    coalesce(value, 'N/A') AS value_text, NULL::DOUBLE AS value_num
FROM texts UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (state))))
UNION ALL
SELECT state, 'governance_' || name, CASE WHEN value IS NULL THEN 'N/A' END, value
FROM numbers UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (state))))
