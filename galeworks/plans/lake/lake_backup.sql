SELECT
    bucket, object_key,
    printf('objects/%08d', row_number() OVER (ORDER BY bucket, object_key) - 1) AS entry,
    octet_length(content) AS size_bytes, sha256(content) AS sha256, last_modified
FROM lake_objects
WHERE site = 'source'
