-- One row per scorable model version and feature.
-- uses: scorable_models
SELECT state, version, intercept, unnest(feature_names) AS feature, unnest(weights) AS weight
FROM scorable_models
