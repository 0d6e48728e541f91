-- uses: weather_extract, valid_checkpoints
SELECT
    w.state, date, edition, available_from,
    capacity_mw AS capacidade_mw, capacity_mw IS NOT NULL AS covered
FROM weather_extract w
ASOF LEFT JOIN valid_checkpoints c ON w.state = c.state AND date >= available_from
