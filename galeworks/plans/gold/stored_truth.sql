-- Every stored row's finite generation, capacity and target, and the capacity known at its date.
-- uses: valid_checkpoints
SELECT
    h.*,
    CASE WHEN isfinite(wind_generation_mw) THEN wind_generation_mw END AS generation,
    CASE WHEN isfinite(capacidade_mw) THEN capacidade_mw END AS capacity,
    CASE WHEN isfinite(target_fc) THEN target_fc END AS target,
    capacity_mw AS known
FROM hourly_history h
ASOF LEFT JOIN valid_checkpoints c ON h.state = c.state AND date >= available_from
