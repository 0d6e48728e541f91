-- uses: request_items
SELECT
    batch_id, state,
    count(item_no)::INTEGER AS item_count,
    count(bad_field)::INTEGER AS bad_items,
    min(item_no) FILTER (bad_field IS NOT NULL) AS first_bad_item,
    arg_min(bad_field, item_no) FILTER (bad_field IS NOT NULL) AS first_bad_field,
    CASE WHEN item_count = 0 THEN 'EMPTY' WHEN bad_items > 0 THEN 'INVALID' ELSE 'OK' END AS status
FROM scoring_requests LEFT JOIN request_items USING (batch_id, state)
GROUP BY batch_id, state
