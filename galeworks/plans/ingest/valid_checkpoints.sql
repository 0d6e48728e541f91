-- The checkpoint lines that count.
-- uses: checkpoint_load
SELECT line_id, state, edition, reference_date, available_from, capacity_mw
FROM capacity_checkpoints
WHERE line_id IN (SELECT line_id FROM checkpoint_load WHERE status = 'VALID')
