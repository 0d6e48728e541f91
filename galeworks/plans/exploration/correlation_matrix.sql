-- uses: observed_hours
WITH long AS (
    SELECT
        state, date, name, value,
        list_position(
            ['temperature_2m', 'wind_direction_100m', 'wind_speed_100m', 'wind_generation_mw'], name
        ) AS place
    FROM observed_hours
    UNPIVOT (value FOR name IN (
        temperature_2m, wind_direction_100m, wind_speed_100m, wind_generation_mw
    ))
), pairs AS (
    SELECT
        state, a.name AS column_a, b.name AS column_b, count(*) AS row_count,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
             THEN corr(a.value, b.value) END AS pearson,
        column_b = 'wind_generation_mw' AND pearson IS NOT NULL AS is_ranked
    FROM long a JOIN long b USING (state, date)
    WHERE a.place < b.place
    GROUP BY state, a.name, b.name
)
SELECT
    * EXCLUDE (is_ranked),
    CASE WHEN is_ranked THEN row_number() OVER (
        PARTITION BY state, is_ranked ORDER BY round(pearson, 13) DESC, column_a
    ) END::INTEGER AS target_rank
FROM pairs
