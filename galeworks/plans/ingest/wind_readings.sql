-- Wind readings that have a state and a full hour, with their UTC date and value.
WITH cleaned AS (
    SELECT
        upper(regexp_replace(nom_estado, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS state,
        upper(regexp_replace(nom_tipousina, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS kind,
        regexp_replace(val_geracao, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS written,
        CASE WHEN regexp_full_match(written, '[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?')
             THEN try_cast(replace(written, ',', '.') AS DOUBLE) END AS number,
        CASE WHEN regexp_full_match(din_instante, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):00:00')
             THEN try_cast(din_instante AS TIMESTAMP) END AS wall_time,
        plant_code, published_at
    FROM plant_readings
)
SELECT
    state, plant_code, published_at,
    timezone('UTC', timezone('America/Sao_Paulo', wall_time)) AS date,
    CASE WHEN isfinite(number) THEN number END AS generation_mw
FROM cleaned
WHERE kind = 'EOLIELÉTRICA' AND state <> '' AND year(wall_time) > 0
