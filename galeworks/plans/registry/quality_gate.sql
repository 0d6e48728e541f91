-- uses: model_evaluation, champion_lookup
WITH challengers AS (
    SELECT state, version, num_features
    FROM model_versions
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY version::HUGEINT DESC) = 1
), compared AS (
    SELECT
        c.state, ce.oot_rows, k.version AS champion_version, c.version AS challenger_version,
        ke.mae_mw AS champion_mae_mw, ce.mae_mw AS challenger_mae_mw,
        ke.nmae_pct AS champion_nmae_pct, ce.nmae_pct AS challenger_nmae_pct,
        ce.nmae_pct - ke.nmae_pct AS nmae_delta_pp,
        CASE WHEN k.version IS NULL THEN 'FIRST_CHAMPION'
             WHEN ce.mae_mw < ke.mae_mw THEN 'MAE_IMPROVED_SAME_OOT'
             WHEN c.num_features IS NULL OR k.num_features IS NULL THEN 'NO_FEATURE_COUNT'
             WHEN c.num_features >= k.num_features THEN 'NOT_FEWER_FEATURES'
             WHEN nmae_delta_pp <= 0.05 THEN 'PARSIMONY_WITHIN_NMAE_TOLERANCE_SAME_OOT'
             ELSE 'BEYOND_TOLERANCE' END AS reason
    FROM challengers c
    JOIN model_evaluation ce ON ce.state = c.state AND ce.version = c.version
    LEFT JOIN champion_lookup k ON k.state = c.state
    LEFT JOIN model_evaluation ke ON ke.state = k.state AND ke.version = k.version
    WHERE k.version IS NULL OR ke.version IS NOT NULL
)
SELECT
    * EXCLUDE (reason),
    CASE WHEN reason = 'FIRST_CHAMPION' OR ends_with(reason, 'SAME_OOT') THEN 'PROMOTE'
         ELSE 'REJECT' END AS decision,
    reason
FROM compared
