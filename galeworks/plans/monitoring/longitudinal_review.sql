-- uses: generation_extract, weather_extract, history_clean, history_features, valid_checkpoints
-- uses: closed_month_gate, champion_lookup
WITH hours AS (
    SELECT state, date, temperature_2m, wind_speed_100m, wind_direction_100m, false AS is_context
    FROM weather_extract
    WHERE date >= '2026-10-01 03:00:00' AND date < '2026-11-01 03:00:00'
    UNION ALL
    SELECT state, date, temperature_2m, wind_speed_100m, wind_direction_100m, true
    FROM history_clean
    WHERE date IN ('2026-10-01 01:00:00', '2026-10-01 02:00:00')
), accepted AS (
    SELECT h.*, capacity_mw
    FROM hours h
    ASOF LEFT JOIN valid_checkpoints c ON h.state = c.state AND date >= available_from
    QUALIFY count(*) FILTER (is_context) OVER (PARTITION BY h.state) = 2
        AND bool_and(capacity_mw IS NOT NULL) OVER (PARTITION BY h.state)
), followed AS (
    SELECT
        state, date, strftime(date - INTERVAL 3 HOUR, '%Y-%m-%d') AS local_day,
        wind_generation_mw, capacity_mw, temperature_2m, wind_speed_100m, wind_direction_100m,
        wind_speed_100m / nullif(temperature_2m + 0.1, 0) AS wind_temp_ratio,
        sin(2 * pi() * hour(date) / 24) AS hour_sin, cos(2 * pi() * hour(date) / 24) AS hour_cos,
        sin(2 * pi() * month(date) / 12) AS month_sin,
        cos(2 * pi() * month(date) / 12) AS month_cos,
        avg(wind_speed_100m) OVER (
            PARTITION BY state ORDER BY date RANGE INTERVAL 10799 SECOND PRECEDING
        ) AS wind_speed_roll_mean_3h
    FROM accepted LEFT JOIN generation_extract USING (state, date)
    QUALIFY wind_temp_ratio IS NOT NULL AND NOT is_context AND date = date_trunc('hour', date)
), complete_days AS (
    SELECT state, local_day, row_number() OVER (PARTITION BY state ORDER BY local_day) AS nth
    FROM followed
    GROUP BY state, local_day
    HAVING count(wind_generation_mw) = 24
), due AS (
    SELECT state, nth || '_days' AS review, local_day AS through
    FROM complete_days
    WHERE nth IN (7, 14)
    UNION ALL
    SELECT state, 'closed_month', '2026-10-31'
    FROM closed_month_gate
    WHERE local_month = '2026-10' AND status = 'CLOSED'
), both_windows AS (
    SELECT *, false AS is_reference FROM followed JOIN due USING (state) WHERE local_day <= through
    UNION ALL BY NAME
    SELECT *, true AS is_reference
    FROM history_features JOIN due USING (state)
    WHERE strftime(date - INTERVAL 3 HOUR, '%Y-%m') = '2026-09'
), by_feature AS (
    FROM both_windows UNPIVOT (value FOR feature IN (
        temperature_2m, wind_speed_100m, wind_direction_100m, wind_temp_ratio,
        hour_sin, hour_cos, month_sin, month_cos, wind_speed_roll_mean_3h
    ))
), gaps AS (
    SELECT
        state, review, feature,
        count(*) FILTER (is_reference) OVER whole AS n, count(*) OVER whole - n AS m,
        count(*) FILTER (is_reference) OVER rising / n
            - count(*) FILTER (NOT is_reference) OVER rising / m AS gap
    FROM by_feature
    WINDOW whole AS (PARTITION BY state, review, feature),
        rising AS (PARTITION BY state, review, feature ORDER BY round(value, 9))
), drift AS (
    SELECT
        state, review,
        count(DISTINCT feature) FILTER (abs(gap) > 1.3581 * sqrt(1 / n + 1 / m)) / 9 AS drift_share
    FROM gaps
    WHERE n > 0 AND m > 0
    GROUP BY state, review
), errors AS (
    SELECT
        state, review, version, baseline_nmae_pct, c.training_end, date, local_day, capacity_mw,
        (intercept + sum(value * weights[list_position(feature_names, feature)])) * capacity_mw
            - wind_generation_mw AS error_mw
    FROM by_feature JOIN champion_lookup c USING (state) JOIN model_versions USING (state, version)
    WHERE scorable AND NOT is_reference
    GROUP BY
        state, review, version, baseline_nmae_pct, c.training_end, date, local_day, capacity_mw,
        intercept, wind_generation_mw
)
SELECT
    state, review, version AS model_version, max(local_day) AS last_day,
    coalesce(max(nth), 0) AS complete_days, count(*) AS current_rows,
    count(error_mw) AS evaluated_rows, drift_share, drift_share >= 0.5 AS data_drift,
    100 * avg(abs(error_mw)) / max(capacity_mw) FILTER (error_mw IS NOT NULL) AS current_nmae_pct,
    baseline_nmae_pct,
    coalesce(current_nmae_pct - baseline_nmae_pct >= 2, false) AS performance_drift,
    avg(error_mw) AS bias_mw
FROM errors JOIN drift USING (state, review) LEFT JOIN complete_days USING (state, local_day)
GROUP BY state, review, version, drift_share, baseline_nmae_pct, training_end
HAVING training_end IS NULL OR training_end < min(date)
