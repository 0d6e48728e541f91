SELECT
    state,
    lag(date) OVER (PARTITION BY state ORDER BY date) + INTERVAL 1 HOUR AS gap_start,
    date - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', gap_start, date) AS missing_hours
FROM (SELECT DISTINCT state, date FROM hourly_history WHERE date = date_trunc('hour', date))
QUALIFY missing_hours > 0
