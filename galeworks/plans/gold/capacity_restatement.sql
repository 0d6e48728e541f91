-- uses: stored_truth
SELECT
    row_id, state, date,
    capacity AS old_capacity_mw, known AS new_capacity_mw, target AS old_target_fc,
    CASE WHEN generation / known IS NOT NULL
         THEN greatest(0, least(1, generation / known)) END AS new_target_fc
FROM stored_truth
WHERE (capacity IS NULL) <> (known IS NULL) OR abs(capacity - known) > 1e-12
    OR (target IS NULL) <> (new_target_fc IS NULL) OR abs(target - new_target_fc) > 1e-12
