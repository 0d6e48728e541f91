-- uses: stored_truth
WITH counted AS (
    SELECT
        state, count(*) AS row_count, min(date) AS start_date, max(date) AS end_date,
        min(target) AS target_fc_min, max(target) AS target_fc_max,
        count(*) - count(DISTINCT date) AS duplicate_rows,
        count(*) FILTER (date < previous) AS unordered_rows,
        count(*) FILTER ((
            isfinite(temperature_2m) AND isfinite(wind_speed_100m) AND isfinite(wind_direction_100m)
            AND isfinite(generation) AND isfinite(capacity) AND isfinite(target)
            AND temperature_2m <> -0.1
        ) IS NOT TRUE) AS null_rows,
        count(*) FILTER (generation < 0 OR capacity <= 0 OR target < 0 OR target > 1) AS range_rows,
        count(*) FILTER (
            capacity > 0 AND generation IS NOT NULL
            AND abs(target - greatest(0, least(1, generation / nullif(capacity, 0)))) > 1e-12
        ) AS target_rows,
        count(*) FILTER (known IS NULL) AS uncovered_rows,
        count(*) FILTER (abs(capacity - known) > 1e-12) AS capacity_rows
    FROM (
        SELECT *, lag(date) OVER (PARTITION BY state ORDER BY row_id) AS previous FROM stored_truth
    )
    GROUP BY state
), absent AS (
    SELECT state, unnest(generate_series(start_date, end_date, INTERVAL 1 HOUR)) AS date
    FROM counted
    EXCEPT
    SELECT state, date FROM hourly_history
), gaps AS (
    SELECT a.state, count(*) AS hours, count(*) FILTER (b.date IS NULL) AS runs
    FROM absent a
    LEFT JOIN absent b ON a.state = b.state AND b.date = a.date - INTERVAL 1 HOUR
    GROUP BY a.state
)
SELECT
    state, row_count, start_date, end_date, target_fc_min, target_fc_max,
    coalesce(gaps.hours, 0) AS missing_hours, coalesce(runs, 0) AS gap_count,
    duplicate_rows, unordered_rows, null_rows, range_rows, target_rows, uncovered_rows,
    capacity_rows,
    greatest(
        duplicate_rows, unordered_rows, null_rows, range_rows, target_rows, uncovered_rows,
        capacity_rows
    ) = 0 AS passed
FROM counted LEFT JOIN gaps USING (state)
