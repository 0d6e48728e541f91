-- uses: archived_summaries, lake_csv_lines
WITH latest AS (
    SELECT
        folder, summary_key, hourly_key,
        json_extract_string(summary, '$.execution_id') AS execution,
        json_extract_string(summary, '$.model.run_id') AS run,
        page_key IN (SELECT object_key FROM lake_objects WHERE site = 'source' AND bucket = 'lake')
            AS has_page
    FROM archived_summaries
    QUALIFY row_number() OVER (
        PARTITION BY folder ORDER BY last_modified DESC, summary_key DESC
    ) = 1
)
SELECT
    folder, summary_key,
    CASE WHEN run IS NOT NULL THEN execution END AS execution_id,
    CASE WHEN execution IS NOT NULL THEN run END AS model_run_id,
    CASE WHEN count(object_key) > 0 THEN count(fields) END AS hourly_rows,
    CASE WHEN execution_id IS NULL THEN 'BAD_SUMMARY'
         WHEN NOT has_page OR hourly_rows IS NULL THEN 'MISSING_FILE'
         WHEN count(*) FILTER (fields[list_position(header, 'execution_id')] = execution)
            < hourly_rows THEN 'OTHER_EXECUTION'
         WHEN count(*) FILTER (fields[list_position(header, 'model_run_id')] = run)
            < hourly_rows THEN 'OTHER_MODEL'
         ELSE 'OK' END AS status
FROM latest LEFT JOIN lake_csv_lines ON object_key = hourly_key
GROUP BY folder, summary_key, execution, run, has_page
