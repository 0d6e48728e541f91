WITH loads AS (
    SELECT
        state, date,
        date_trunc('month', date - INTERVAL 3 HOUR) AS opens,
        lag(date) OVER (PARTITION BY state, opens ORDER BY row_id) AS previous,
        epoch_us(date) - epoch_us(min(date) OVER (PARTITION BY state, opens)) AS elapsed
    FROM hourly_history
)
SELECT
    state, strftime(opens, '%Y-%m') AS local_month,
    count(*) AS row_count, min(date) AS start_date, max(date) AS end_date,
    max(elapsed) // 3600000000 + 1 - count(DISTINCT date) FILTER (elapsed % 3600000000 = 0)
        AS missing_hours,
    CASE WHEN count(DISTINCT date) < count(*) THEN 'DUPLICATE_HOURS'
         WHEN bool_or(date <> date_trunc('hour', date)) THEN 'OFF_GRID'
         WHEN bool_or(date < previous) THEN 'UNORDERED'
         WHEN count(*) = 24 * day(last_day(opens)) THEN 'COMPLETE_MONTH'
         ELSE 'PARTIAL_WINDOW' END AS window_status
FROM loads
GROUP BY state, opens
