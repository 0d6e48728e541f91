-- uses: monitoring_diagnosis
SELECT
    d.state, d.local_day, d.nmae_pct,
    count(r.nmae_pct) AS reference_days,
    quantile_cont(r.nmae_pct, 0.5) AS reference_median,
    quantile_cont(r.nmae_pct, 0.9) AS reference_p90,
    max(r.nmae_pct) AS reference_max,
    count(*) FILTER (r.nmae_pct >= d.nmae_pct) AS days_at_least
FROM monitoring_diagnosis d
LEFT JOIN monitoring_diagnosis r ON r.state = d.state AND r.window_role = 'reference'
WHERE d.window_role = 'current' AND d.nmae_pct IS NOT NULL
GROUP BY d.state, d.local_day, d.nmae_pct
