-- Every scorable version's unclipped prediction and error for every hour of its state.
-- uses: model_terms, feature_values, local_features
WITH predicted AS (
    SELECT state, version, date, intercept + sum(weight * value ORDER BY feature) AS predicted_fc
    FROM model_terms JOIN feature_values USING (state, feature)
    GROUP BY state, version, date, intercept
)
SELECT *, predicted_fc * capacidade_mw - wind_generation_mw AS error_mw
FROM predicted JOIN local_features USING (state, date)
