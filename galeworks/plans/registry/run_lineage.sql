-- uses: run_records_upsert
WITH runs AS (
    SELECT
        run_id,
        max(value_text) FILTER (kind = 'input' AND name = 'training') AS training,
        max(value_text) FILTER (kind = 'input' AND name = 'testing') AS testing,
        max(value_text) FILTER (kind = 'tag' AND name = 'optimization_run_id') AS tuned_by
    FROM run_records_upsert
    GROUP BY run_id
)
SELECT
    state, version, m.run_id,
    own.training AS training_source, own.testing AS testing_source,
    own.tuned_by AS optimization_run_id, tuner.training AS search_source,
    own.training = tuner.training AS same_training_data,
    version::HUGEINT = max(version::HUGEINT) OVER (PARTITION BY state, m.run_id) AS latest_of_run
FROM model_versions m
LEFT JOIN runs own ON own.run_id = m.run_id
LEFT JOIN runs tuner ON tuner.run_id = own.tuned_by
