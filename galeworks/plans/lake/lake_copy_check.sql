SELECT
    bucket, object_key,
    CASE WHEN r.content IS NULL THEN 'MISSING'
         WHEN s.content IS NULL THEN 'EXTRA'
         WHEN octet_length(s.content) <> octet_length(r.content) THEN 'SIZE_CHANGED'
         ELSE 'CONTENT_CHANGED' END AS problem,
    octet_length(s.content) AS source_bytes, octet_length(r.content) AS restored_bytes,
    sha256(s.content) AS source_sha256, sha256(r.content) AS restored_sha256
FROM (SELECT * FROM lake_objects WHERE site = 'source') s
FULL JOIN (SELECT * FROM lake_objects WHERE site = 'restored') r USING (bucket, object_key)
WHERE s.content IS DISTINCT FROM r.content
