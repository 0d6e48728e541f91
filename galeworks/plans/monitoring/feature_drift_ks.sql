-- uses: window_values
WITH gaps AS (
    SELECT
        state, feature, n, m,
        count(*) FILTER (is_reference) OVER rising / n
            - count(*) FILTER (NOT is_reference) OVER rising / m AS gap
    FROM window_values
    WINDOW rising AS (PARTITION BY state, feature ORDER BY rounded)
)
SELECT
    state, feature, n AS reference_rows, m AS current_rows, max(abs(gap)) AS statistic,
    1.3581 * sqrt(1 / n + 1 / m) AS critical_value, statistic > critical_value AS drifted
FROM gaps
GROUP BY state, feature, n, m
