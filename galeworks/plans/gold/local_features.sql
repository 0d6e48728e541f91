-- Feature rows with their local day and month. Local time has been UTC-3 since 2019.
-- uses: history_features
SELECT
    *,
    strftime(date - INTERVAL 3 HOUR, '%Y-%m-%d') AS local_day,
    strftime(date - INTERVAL 3 HOUR, '%Y-%m') AS local_month
FROM history_features
