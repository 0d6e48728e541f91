-- uses: hourly_comparison
WITH late AS (
    SELECT state, date, arg_max(wind_generation_mw, row_id) AS late_mw
    FROM hourly_history
    WHERE isfinite(wind_generation_mw) AND wind_generation_mw >= 0
    GROUP BY state, date
), filled AS (
    SELECT *, abs(predicted_mw - coalesce(observed_mw, late_mw)) AS error_after
    FROM hourly_comparison LEFT JOIN late USING (state, date)
)
SELECT
    state, count(*) AS row_count,
    count(absolute_error_mw) AS valid_before, count(error_after) AS valid_after,
    100 * avg(absolute_error_mw) / max(capacidade_mw) FILTER (truth_valid) AS nmae_before_pct,
    100 * avg(error_after) / max(capacidade_mw) FILTER (error_after IS NOT NULL) AS nmae_after_pct
FROM filled
GROUP BY state
