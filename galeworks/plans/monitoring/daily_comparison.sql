-- uses: hourly_comparison
SELECT
    state, local_day, count(*) AS weather_hours, count(observed_mw) AS valid_hours,
    CASE valid_hours WHEN 0 THEN 'SEM_TRUTH' WHEN 24 THEN 'DIA_COMPLETO' ELSE 'TRUTH_PARCIAL' END
        AS status,
    avg(absolute_error_mw) AS mae_mw,
    100 * mae_mw / max(capacidade_mw) FILTER (truth_valid) AS nmae_pct,
    avg(error_mw) AS bias_mw
FROM hourly_comparison
GROUP BY state, local_day
