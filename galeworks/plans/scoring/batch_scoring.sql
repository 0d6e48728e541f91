-- uses: request_items, valid_checkpoints, champion_lookup, model_terms
WITH accepted AS (
    SELECT
        i.*, capacity_mw,
        avg(wind_speed_100m) OVER (
            PARTITION BY batch_id ORDER BY date RANGE INTERVAL 10799 SECOND PRECEDING
        ) AS mean_speed
    FROM request_items i
    ASOF LEFT JOIN valid_checkpoints c ON i.state = c.state AND date >= available_from
    QUALIFY bool_and(bad_field IS NULL AND capacity_mw IS NOT NULL) OVER (PARTITION BY batch_id)
)
SELECT
    batch_id, item_no, state, date, version AS model_version,
    greatest(0, least(1, intercept + sum(weight * CASE feature
        WHEN 'temperature_2m' THEN temperature_2m
        WHEN 'wind_speed_100m' THEN wind_speed_100m
        WHEN 'wind_direction_100m' THEN wind_direction_100m
        WHEN 'wind_temp_ratio' THEN wind_speed_100m / (temperature_2m + 0.1)
        WHEN 'hour_sin' THEN sin(2 * pi() * hour(date) / 24)
        WHEN 'hour_cos' THEN cos(2 * pi() * hour(date) / 24)
        WHEN 'month_sin' THEN sin(2 * pi() * month(date) / 12)
        WHEN 'month_cos' THEN cos(2 * pi() * month(date) / 12)
        ELSE mean_speed END))) AS predicted_fc,
    predicted_fc * capacity_mw AS predicted_mw
FROM accepted JOIN champion_lookup USING (state) JOIN model_terms USING (state, version)
GROUP BY batch_id, item_no, state, date, version, intercept, capacity_mw
