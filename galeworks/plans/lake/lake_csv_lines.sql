-- The data lines of the lake's CSV files. A file without any has one row with null fields.
WITH files AS (
    SELECT
        object_key,
        [x FOR x IN regexp_split_to_array(decode(content), '\r?\n') IF x <> ''] AS lines
    FROM lake_objects
    WHERE site = 'source' AND bucket = 'lake' AND ends_with(object_key, '.csv')
)
SELECT
    object_key,
    coalesce(string_split(lines[1], ','), []) AS header,
    string_split(unnest(CASE WHEN len(lines) > 1 THEN lines[2:] ELSE [NULL] END), ',') AS fields
FROM files
