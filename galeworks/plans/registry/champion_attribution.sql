-- uses: champion_predictions, model_terms, feature_values
WITH backgrounds AS (
    SELECT state, version, avg(predicted_fc) AS base_fc
    FROM champion_predictions
    WHERE local_month = '2026-08'
    GROUP BY state, version
)
SELECT
    state, date, feature, value AS feature_value,
    weight * (value - avg(value) OVER (PARTITION BY state, feature)) AS contribution, base_fc
FROM backgrounds JOIN model_terms USING (state, version) JOIN feature_values USING (state, feature)
WHERE local_month = '2026-08'
