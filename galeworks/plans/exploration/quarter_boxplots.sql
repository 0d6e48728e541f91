-- uses: observed_hours
WITH labelled AS (
    SELECT state, year(date) || '-Q' || quarter(date) AS year_quarter, mw FROM observed_hours
), boxes AS (
    SELECT
        state, year_quarter, quantile_cont(mw, 0.25) AS p25, quantile_cont(mw, 0.5) AS p50,
        quantile_cont(mw, 0.75) AS p75
    FROM labelled
    GROUP BY state, year_quarter
), fenced AS (
    SELECT *, greatest(p25 - mw, mw - p75) - 1.5 * (p75 - p25) > 1e-9 AS is_outlier
    FROM labelled JOIN boxes USING (state, year_quarter)
)
SELECT
    state, year_quarter, count(*) AS row_count, p25, p50, p75,
    min(mw) FILTER (NOT is_outlier) AS whisker_low, max(mw) FILTER (NOT is_outlier) AS whisker_high,
    count(*) FILTER (is_outlier) AS outlier_count
FROM fenced
GROUP BY state, year_quarter, p25, p50, p75
