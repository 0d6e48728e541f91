-- uses: forecast_next_24h, valid_checkpoints, champion_lookup, model_terms
WITH accepted AS (
    SELECT
        f.*, capacity_mw,
        avg(wind_speed_100m) OVER (
            PARTITION BY forecast_id ORDER BY date RANGE INTERVAL 10799 SECOND PRECEDING
        ) AS mean_speed
    FROM forecast_next_24h f
    ASOF LEFT JOIN valid_checkpoints c ON f.state = c.state AND date >= available_from
    QUALIFY bool_and((
        capacity_mw IS NOT NULL AND wind_speed_100m BETWEEN 0 AND 150
        AND wind_direction_100m BETWEEN 0 AND 360 AND temperature_2m BETWEEN 10 AND 45
    ) IS TRUE) OVER (PARTITION BY forecast_id)
)
SELECT
    forecast_id, lead_no, state, date, wind_speed_100m, version AS model_version,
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
GROUP BY forecast_id, lead_no, state, date, wind_speed_100m, version, intercept, capacity_mw
