-- uses: window_values
WITH spans AS (
    SELECT
        *,
        count(*) FILTER (is_reference) OVER rising / n
            - count(*) FILTER (NOT is_reference) OVER rising / m AS gap,
        lead(value) OVER rising - value AS width
    FROM window_values
    WINDOW rising AS (PARTITION BY state, feature ORDER BY value)
)
SELECT
    state, feature, sum(abs(gap) * width) AS distance,
    stddev_pop(value) FILTER (is_reference) AS reference_std,
    distance / greatest(reference_std, 0.001) AS normed_distance
FROM spans
GROUP BY state, feature
