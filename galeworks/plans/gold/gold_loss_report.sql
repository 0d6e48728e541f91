-- uses: generation_hour_quality, generation_extract, weather_extract, weather_response_checks
-- uses: capacity_asof, closed_month_gate
WITH events AS (
    SELECT
        q.state, q.date, total_records, missing_records,
        CASE WHEN missing_records > 0 THEN 'voided'
             WHEN wind_generation_mw IS NULL THEN 'out of range'
             WHEN m.status IS DISTINCT FROM 'CLOSED' THEN 'open'
             WHEN temperature_2m IS NULL THEN 'no weather'
             WHEN NOT covered THEN 'no capacity'
             WHEN temperature_2m = -0.1 THEN 'no ratio'
             ELSE 'gold' END AS fate
    FROM generation_hour_quality q
    LEFT JOIN generation_extract USING (state, date)
    LEFT JOIN weather_extract USING (state, date)
    LEFT JOIN capacity_asof USING (state, date)
    LEFT JOIN closed_month_gate m
        ON m.state = q.state AND m.local_month = strftime(q.date - INTERVAL 3 HOUR, '%Y-%m')
    UNION ALL BY NAME
    SELECT state, date, 'weather' AS fate FROM weather_extract
    UNION ALL BY NAME
    SELECT state, try(make_timestamp(time_start * 1000000)) AS date, 'rejected' AS fate
    FROM weather_responses JOIN weather_response_checks USING (response_id, state)
    WHERE status != 'OK'
)
SELECT
    state, strftime(date - INTERVAL 3 HOUR, '%Y-%m') AS local_month,
    count(*) FILTER (fate = 'rejected') AS rejected_responses,
    coalesce(sum(total_records), 0)::BIGINT AS total_records,
    coalesce(sum(missing_records), 0)::BIGINT AS missing_records,
    24 * day(last_day(min(date) - INTERVAL 3 HOUR)) AS expected_hours,
    expected_hours - count(events.total_records) AS silent_hours,
    count(*) FILTER (fate = 'voided') AS voided_hours,
    count(*) FILTER (fate = 'out of range') AS out_of_range_hours,
    count(*) FILTER (fate = 'open') AS open_month_hours,
    count(*) FILTER (fate = 'no weather') AS no_weather_hours,
    count(*) FILTER (fate = 'no capacity') AS no_capacity_hours,
    count(*) FILTER (fate = 'no ratio') AS undefined_ratio_hours,
    count(*) FILTER (fate = 'gold') AS gold_hours
FROM events
WHERE year(date - INTERVAL 3 HOUR) = 2026
GROUP BY state, local_month
