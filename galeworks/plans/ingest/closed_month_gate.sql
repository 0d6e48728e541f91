-- uses: generation_extract
WITH months AS (
    SELECT
        state,
        unnest(generate_series(
            TIMESTAMP '2026-01-01 03:00:00', TIMESTAMP '2026-12-01 03:00:00', INTERVAL 1 MONTH
        )) AS opens
    FROM (SELECT DISTINCT state FROM generation_extract)
)
SELECT
    m.state,
    strftime(opens, '%Y-%m') AS local_month,
    date_diff('hour', opens, opens + INTERVAL 1 MONTH) AS expected_hours,
    count(date) AS complete_hours,
    opens + INTERVAL 1 MONTH - INTERVAL 1 HOUR AS expected_last_hour,
    max(date) AS last_hour,
    CASE WHEN last_hour IS NULL THEN 'EMPTY'
         WHEN last_hour = expected_last_hour THEN 'CLOSED'
         ELSE 'OPEN' END AS status
FROM months m
LEFT JOIN generation_extract g
    ON g.state = m.state AND date >= opens AND date < opens + INTERVAL 1 MONTH
GROUP BY m.state, opens
