-- uses: history_clean
WITH speeds AS (
    SELECT
        state, wind_speed_100m AS speed,
        CASE WHEN month(date) BETWEEN 8 AND 11 THEN 'windy' ELSE 'other' END AS season
    FROM history_clean
), seasons AS (
    SELECT
        state, season, stddev_samp(speed) * pow(count(*), -0.2) AS bandwidth,
        min(speed) - 2 * bandwidth AS low, max(speed) + 2 * bandwidth AS high
    FROM speeds
    GROUP BY state, season
    HAVING min(speed) < max(speed)
), points AS (
    SELECT *, low + (high - low) * point_no / 99 AS wind_speed
    FROM (SELECT *, unnest(range(100))::INTEGER AS point_no FROM seasons)
)
SELECT
    state, season, point_no, bandwidth, wind_speed,
    avg(exp(-pow((wind_speed - speed) / bandwidth, 2) / 2)) / bandwidth / sqrt(2 * pi()) AS density
FROM points JOIN speeds USING (state, season)
GROUP BY state, season, point_no, bandwidth, wind_speed
