-- Every item of every scoring request, with its UTC date and its first bad field.
WITH listed AS (
    SELECT
        batch_id, state, (generate_subscripts(predictions, 1) - 1)::INTEGER AS item_no,
        unnest(predictions) AS item
    FROM scoring_requests
), dated AS (
    SELECT
        batch_id, state, item_no,
        item.wind_speed_100m, item.wind_direction_100m, item.temperature_2m,
        CASE WHEN NOT starts_with(item.date, '0000') AND regexp_full_match(
            item.date,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
        ) THEN try_cast(item.date[1:19] AS TIMESTAMP) - to_minutes(coalesce(
            60 * try_cast(item.date[20:22] AS INTEGER)
            + try_cast(item.date[20:20] || item.date[24:25] AS INTEGER), 0
        )) END AS date
    FROM listed
)
SELECT
    *,
    CASE WHEN date IS NULL THEN 'date'
         WHEN (wind_speed_100m BETWEEN 0 AND 150) IS NOT TRUE THEN 'wind_speed_100m'
         WHEN (wind_direction_100m BETWEEN 0 AND 360) IS NOT TRUE THEN 'wind_direction_100m'
         WHEN (temperature_2m BETWEEN 10 AND 45) IS NOT TRUE THEN 'temperature_2m' END AS bad_field
FROM dated
