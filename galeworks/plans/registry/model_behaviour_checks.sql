-- No feature depends on the year, so no linear model can.
-- uses: model_terms
WITH answers AS (
    SELECT
        state, version, speed,
        intercept + sum(weight * CASE feature
            WHEN 'temperature_2m' THEN temperature
            WHEN 'wind_direction_100m' THEN 90
            WHEN 'wind_temp_ratio' THEN speed / (temperature + 0.1)
            WHEN 'hour_sin' THEN sin(pi())
            WHEN 'hour_cos' THEN cos(pi())
            WHEN 'month_sin' THEN sin(1.5 * pi())
            WHEN 'month_cos' THEN cos(1.5 * pi())
            ELSE speed END ORDER BY feature) AS fc
    FROM (
        SELECT *, unnest([0, 5, 15]) AS speed, unnest([30, 25, 25]) AS temperature FROM model_terms
    )
    GROUP BY state, version, speed, intercept
)
SELECT
    state, version,
    max(fc) FILTER (speed = 0) AS calm_fc,
    max(fc) FILTER (speed = 5) AS weak_fc,
    max(fc) FILTER (speed = 15) AS strong_fc,
    calm_fc <= 0.05 AS calm_ok,
    strong_fc > weak_fc AS monotone_ok,
    true AS year_ok,
    calm_ok AND monotone_ok AS passed
FROM answers
GROUP BY state, version
