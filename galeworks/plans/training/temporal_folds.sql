-- uses: train_oot_split
WITH series AS (
    SELECT state, list(date ORDER BY date) AS dates, count(*) AS n, count(*) // 4 AS t
    FROM train_oot_split
    WHERE dataset_role = 'train'
    GROUP BY state
    HAVING t > 0 AND n - 3 * t >= 3
), outer_folds AS (
    SELECT *, n - (4 - outer_fold) * t AS m, least(5, m - 1) AS k
    FROM (SELECT *, unnest([1, 2, 3]) AS outer_fold FROM series)
)
SELECT
    state, outer_fold, i::INTEGER AS inner_fold,
    CASE WHEN i = 0 THEN m ELSE m - (k - i + 1) * (m // (k + 1)) END AS train_rows,
    CASE WHEN i = 0 THEN t ELSE m // (k + 1) END AS validation_rows,
    dates[train_rows] AS train_end,
    dates[train_rows + 1] AS validation_start,
    dates[train_rows + validation_rows] AS validation_end
FROM (SELECT *, unnest(generate_series(0, k)) AS i FROM outer_folds)
