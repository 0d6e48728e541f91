WITH answers AS (
    SELECT DISTINCT
        *,
        (date IS NOT NULL AND isfinite(predicted_fc) AND predicted_fc BETWEEN 0 AND 1
            AND isfinite(predicted_mw) AND predicted_mw >= 0) IS TRUE AS ok
    FROM probe_responses
)
SELECT
    probe_id,
    count(*) FILTER (s.site IS NOT NULL AND r.site IS NOT NULL) AS paired_items,
    count(*) - paired_items AS unpaired_items,
    count(*) FILTER (NOT s.ok) + count(*) FILTER (NOT r.ok) AS invalid_rows,
    count(*) FILTER (s.ok AND r.ok AND s.date <> r.date) AS date_mismatches,
    max(abs(s.predicted_fc - r.predicted_fc)) FILTER (s.ok AND r.ok) AS max_fc_diff,
    max(abs(s.predicted_mw - r.predicted_mw)) FILTER (s.ok AND r.ok) AS max_mw_diff,
    (unpaired_items = 0 AND invalid_rows = 0 AND date_mismatches = 0
        AND max_fc_diff <= 1e-12 AND max_mw_diff <= 1e-9) IS TRUE AS passed
FROM (SELECT * FROM answers WHERE site = 'source') s
FULL JOIN (SELECT * FROM answers WHERE site = 'restored') r USING (probe_id, item_no)
GROUP BY probe_id
