-- uses: lake_csv_lines
WITH lines AS (
    SELECT
        object_key, header, fields,
        fields[list_position(header, 'date')] AS written_date,
        [CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              THEN try_cast(x AS DOUBLE) END
         FOR x IN [fields[list_position(header, 'temperature_2m')],
                   fields[list_position(header, 'wind_speed_100m')],
                   fields[list_position(header, 'wind_direction_100m')]]] AS numbers
    FROM lake_csv_lines
    WHERE starts_with(object_key, 'landing/weather/')
), files AS (
    SELECT
        object_key, header,
        ['date', 'temperature_2m', 'wind_direction_100m', 'wind_speed_100m'] AS required,
        count(fields) AS data_rows,
        count(*) FILTER (
            len(fields) = 4
            AND regexp_full_match(written_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}Z')
            AND year(try_cast(left(written_date, 10) AS DATE)) > 0
            AND numbers[1] BETWEEN -50 AND 60
            AND numbers[2] BETWEEN 0 AND 200
            AND numbers[3] BETWEEN 0 AND 360
        ) AS good_rows
    FROM lines
    GROUP BY object_key, header
), offenders AS (
    SELECT
        *,
        [x FOR x IN required IF NOT list_contains(header, x)] AS absent,
        [x FOR x IN list_distinct(header)
         IF NOT list_contains(required, x) OR len([y FOR y IN header IF y = x]) > 1] AS surplus
    FROM files
)
SELECT
    object_key,
    coalesce(array_to_string(absent, ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(surplus), ','), '') AS unknown_columns,
    data_rows,
    CASE WHEN len(absent) + len(surplus) = 0 THEN data_rows - good_rows END AS bad_rows,
    coalesce(bad_rows = 0, false) AS accepted
FROM offenders
