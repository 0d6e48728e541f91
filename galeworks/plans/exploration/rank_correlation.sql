-- uses: observed_hours
WITH ranked AS (
    SELECT
        state, wind_speed_100m AS speed, mw,
        rank() OVER (PARTITION BY state ORDER BY speed)
            + (count(*) OVER (PARTITION BY state, speed) - 1) / 2 AS speed_rank,
        rank() OVER (PARTITION BY state ORDER BY mw)
            + (count(*) OVER (PARTITION BY state, mw) - 1) / 2 AS mw_rank
    FROM observed_hours
)
SELECT
    state, count(*) AS row_count,
    CASE WHEN min(speed) < max(speed) AND min(mw) < max(mw) THEN corr(speed, mw) END AS pearson,
    CASE WHEN pearson IS NOT NULL THEN corr(speed_rank, mw_rank) END AS spearman
FROM ranked
GROUP BY state
