WITH faults AS (
    SELECT
        *,
        CASE WHEN state IS NULL OR edition IS NULL OR publication_date IS NULL
               OR reference_date IS NULL OR available_from IS NULL OR capacity_mw IS NULL
               OR source IS NULL OR reported_reference_period IS NULL OR date_basis IS NULL
               OR source_url IS NULL OR notes IS NULL THEN 'NULL_FIELD'
             WHEN edition < 1 OR NOT isfinite(capacity_mw) OR capacity_mw <= 0
               OR source <> 'WIND_BULLETIN'
               OR NOT regexp_full_match(reported_reference_period, '\d{4}-\d\d')
               OR date_basis NOT IN ('explicit_source_reference', 'publication_date_proxy')
               OR NOT starts_with(source_url, 'https://') THEN 'BAD_VALUE'
             WHEN reference_date > available_from
               OR available_from <> publication_date THEN 'BAD_DATES' END AS fault
    FROM capacity_checkpoints
), judged AS (
    SELECT
        *,
        CASE WHEN fault IS NOT NULL THEN fault
             WHEN line_id > min(line_id) OVER (PARTITION BY fault, state, edition)
               OR line_id > min(line_id) OVER (PARTITION BY fault, state, reference_date)
               OR line_id > min(line_id) OVER (PARTITION BY fault, state, available_from)
             THEN 'REPEATED'
             ELSE 'VALID' END AS status
    FROM faults
)
SELECT
    line_id, state, available_from,
    CASE WHEN status = 'VALID'
         THEN lead(available_from) OVER (PARTITION BY state, status ORDER BY available_from)
    END AS available_until,
    CASE WHEN isfinite(capacity_mw) THEN capacity_mw END AS capacity_mw,
    status
FROM judged
