-- The feature values of August (the reference) and September, for states that have both.
-- uses: feature_values
SELECT
    state, feature, value, round(value, 9) AS rounded, local_month = '2026-08' AS is_reference,
    count(*) FILTER (is_reference) OVER (PARTITION BY state, feature) AS n,
    count(*) FILTER (NOT is_reference) OVER (PARTITION BY state, feature) AS m
FROM feature_values
WHERE local_month IN ('2026-08', '2026-09')
QUALIFY n > 0 AND m > 0
