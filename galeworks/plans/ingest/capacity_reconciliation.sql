-- uses: capacity_events_extract, valid_checkpoints
SELECT
    line_id, c.state, reference_date, capacity_mw,
    count(record_id) AS event_count,
    coalesce(sum(capacity_added_mw), 0) AS released_mw,
    100 * released_mw / capacity_mw AS coverage_pct
FROM valid_checkpoints c
LEFT JOIN capacity_events_extract e ON e.state = c.state AND effective_date <= reference_date::DATE
GROUP BY line_id, c.state, reference_date, capacity_mw
