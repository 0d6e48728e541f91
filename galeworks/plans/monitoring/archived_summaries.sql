-- The archive's summaries, null unless they are JSON objects, and the keys of their other files.
SELECT
    object_key AS summary_key, last_modified, split_part(object_key, '/', 2) AS folder,
    object_key[:-6] || '.hourly.csv' AS hourly_key, object_key[:-6] || '.html' AS page_key,
    CASE WHEN json_valid(decode(content)) AND regexp_matches(decode(content), '^\s*\{')
         THEN decode(content) END AS summary
FROM lake_objects
WHERE site = 'source' AND bucket = 'lake'
    AND regexp_full_match(object_key, 'monitoring/[^/]+/[^/]+\.json')
