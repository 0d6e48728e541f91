WITH pages AS (
    SELECT page_id, CASE WHEN json_valid(body) THEN body END AS page FROM capacity_pages
), listed AS (
    SELECT page_id, json_extract(page, '$.result.records[*]') AS records
    FROM pages
    WHERE json_extract(page, '$.success')::VARCHAR = 'true'
), records AS (
    SELECT page_id, generate_subscripts(records, 1) AS place, unnest(records) AS record FROM listed
), firsts AS (
    SELECT
        try_cast(json_extract_string(record, '$._id') AS BIGINT) AS record_id,
        [regexp_replace(x, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
         FOR x IN json_extract_string(record, [
             '$.DatLiberOpComerRealizado', '$.CodCEG', '$.NumUgUsina', '$.SigUFUsina',
             '$.MdaPotenciaLiberadaComercial', '$.SigTipoGeracao'])] AS field
    FROM records
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY page_id, place) = 1
), converted AS (
    SELECT
        record_id,
        CASE WHEN regexp_full_match(field[1], '\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d')
             THEN try_strptime(field[1], ['%d/%m/%Y', '%Y-%m-%d'])::DATE END AS effective_date,
        field[2] AS plant_id,
        field[3] AS generation_unit,
        upper(field[4]) AS state,
        CASE WHEN contains(field[5], ',') THEN replace(replace(field[5], '.', ''), ',', '.')
             ELSE field[5] END AS kilowatts,
        CASE WHEN regexp_full_match(kilowatts, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN try_cast(kilowatts AS DOUBLE) / 1000 END AS capacity_added_mw
    FROM firsts
    WHERE upper(field[6]) = 'EOL'
)
SELECT * EXCLUDE (kilowatts)
FROM converted
WHERE COLUMNS(*) IS NOT NULL AND year(effective_date) > 0
    AND isfinite(capacity_added_mw) AND capacity_added_mw > 0
