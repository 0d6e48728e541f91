SELECT
    run_id, kind, name, record_id, value_text,
    CASE WHEN isfinite(value_num) THEN value_num END AS value_num, logged_at
FROM run_records
QUALIFY row_number() OVER (
    PARTITION BY run_id, kind, name ORDER BY logged_at DESC, record_id DESC
) = 1
