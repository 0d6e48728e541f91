-- uses: scoring_request_validation, batch_scoring, champion_lookup
SELECT
    batch_id, state,
    CASE WHEN v.status <> 'OK' THEN v.status
         WHEN scorable IS NOT TRUE THEN 'NO_MODEL'
         WHEN count(item_no) = 0 THEN 'NO_CAPACITY'
         ELSE 'SCORED' END AS status,
    count(item_no) AS stored_items, sum(predicted_mw) AS total_mw, max(predicted_mw) AS peak_mw
FROM scoring_request_validation v
LEFT JOIN batch_scoring USING (batch_id, state)
LEFT JOIN champion_lookup USING (state)
GROUP BY batch_id, state, v.status, scorable
