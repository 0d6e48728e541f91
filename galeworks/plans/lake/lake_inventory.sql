SELECT
    site, bucket, count(*) AS object_count,
    sum(octet_length(content))::BIGINT AS total_bytes, max(octet_length(content)) AS largest_bytes
FROM lake_objects
GROUP BY site, bucket
