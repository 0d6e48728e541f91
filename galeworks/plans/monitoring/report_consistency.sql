-- uses: archived_summaries, lake_csv_lines
WITH lines AS (
    SELECT
        object_key,
        try_cast(fields[list_position(header, 'predicted_mw')] AS DOUBLE) AS predicted,
        try_cast(fields[list_position(header, 'observed_mw')] AS DOUBLE) AS observed,
        try_cast(fields[list_position(header, 'capacidade_mw')] AS DOUBLE) AS capacity,
        fields[list_position(header, 'truth_valid')] = 'True' AND isfinite(predicted)
            AND isfinite(observed) AND isfinite(capacity) AND capacity > 0 AS ok
    FROM lake_csv_lines
), files AS (
    SELECT
        object_key, count(*) FILTER (ok) AS valid_lines,
        100 * avg(abs(predicted - observed)) FILTER (ok) / max(capacity) FILTER (ok) AS nmae
    FROM lines
    GROUP BY object_key
), claims AS (
    SELECT
        *,
        try_cast(json_extract(summary, '$.performance.evaluated_rows') AS DOUBLE) AS claimed_rows,
        try_cast(json_extract(summary, '$.performance.current_nmae_pct') AS DOUBLE) AS claimed_nmae
    FROM archived_summaries
)
SELECT
    summary_key,
    CASE WHEN summary IS NULL THEN 'BAD_SUMMARY'
         WHEN object_key IS NULL THEN 'MISSING_FILE'
         WHEN valid_lines <> coalesce(claimed_rows, 0) THEN 'ROWS_DIFFER'
         WHEN valid_lines > 0 AND coalesce(abs(nmae - claimed_nmae) > 1e-6, true)
            THEN 'NMAE_DIFFERS'
         ELSE 'OK' END AS status
FROM claims LEFT JOIN files ON object_key = hourly_key
