-- uses: capacity_events_extract
SELECT *, sum(added_mw) OVER (PARTITION BY state ORDER BY event_month) AS cumulative_mw
FROM (
    SELECT
        state, strftime(effective_date, '%Y-%m') AS event_month, count(*) AS event_count,
        count(DISTINCT plant_id) AS plant_count, sum(capacity_added_mw) AS added_mw
    FROM capacity_events_extract
    GROUP BY state, event_month
)
