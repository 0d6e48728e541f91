-- uses: local_features
WITH treated AS (
    SELECT
        state, date, local_month,
        unnest(['expanding', 'rolling_24m', 'rolling_12m']) AS treatment,
        unnest([NULL, TIMESTAMP '2024-08-01 03:00:00', TIMESTAMP '2025-08-01 03:00:00']) AS opens
    FROM local_features
    WHERE target_fc IS NOT NULL
)
SELECT
    state, treatment,
    count(*) FILTER (trains) AS train_rows,
    min(date) FILTER (trains) AS train_start,
    max(date) FILTER (trains) AS train_end,
    count(*) FILTER (local_month = '2026-08') AS oot_rows,
    CASE WHEN max(date) < '2026-09-01 02:00:00' THEN 'OOT_INCOMPLETE'
         WHEN min(date) > opens THEN 'NOT_COVERED'
         WHEN train_rows = 0 OR oot_rows = 0 THEN 'EMPTY'
         ELSE 'OK' END AS status
FROM (SELECT *, local_month < '2026-08' AND coalesce(date >= opens, true) AS trains FROM treated)
GROUP BY state, treatment, opens
