-- uses: feature_values
WITH windowed AS (
    SELECT
        state, feature,
        unnest(CASE local_month WHEN '2026-08' THEN ['reference']
                                WHEN '2026-09' THEN ['current', local_day] END) AS window_name,
        CASE WHEN feature <> 'wind_direction_100m' THEN value END AS x,
        CASE WHEN feature = 'wind_direction_100m' THEN radians(value) END AS angle
    FROM feature_values
    WHERE feature NOT IN ('hour_sin', 'hour_cos', 'month_sin', 'month_cos')
), described AS (
    SELECT
        state, window_name, feature, count(*) AS row_count, avg(x) AS mean_value,
        quantile_cont(x, 0.1) AS p10, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
        quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.9) AS p90,
        avg(sin(angle)) AS s, avg(cos(angle)) AS c
    FROM windowed
    GROUP BY state, window_name, feature
)
SELECT
    * EXCLUDE (s, c),
    CASE WHEN sqrt(s * s + c * c) > 1e-12 THEN (degrees(atan2(s, c)) + 360) % 360 END
        AS circular_mean,
    sqrt(s * s + c * c) AS concentration
FROM described
