-- uses: window_values
WITH ordered AS (
    SELECT state, feature, list(rounded ORDER BY rounded) AS sorted, count(*) AS total
    FROM window_values
    WHERE is_reference
    GROUP BY state, feature
), cut AS (
    SELECT
        state, feature,
        list_distinct([sorted[(k * total + 9) // 10] FOR k IN generate_series(1, 9)]) AS cuts
    FROM ordered
), bins AS (
    SELECT
        state, feature, len(cuts) + 1 AS bins, len([x FOR x IN cuts IF x < rounded]) AS bin,
        greatest(count(*) FILTER (is_reference) / n, 0.0001) AS r,
        greatest(count(*) FILTER (NOT is_reference) / m, 0.0001) AS c
    FROM window_values JOIN cut USING (state, feature)
    GROUP BY state, feature, bins, bin, n, m
)
SELECT state, feature, max(bins)::INTEGER AS bin_count, sum((c - r) * ln(c / r)) AS psi
FROM bins
GROUP BY state, feature
