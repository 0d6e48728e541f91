-- uses: lake_backup
SELECT
    bucket, count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes,
    count(*) AS verified_objects, min(sha256) AS lowest_sha256, max(sha256) AS highest_sha256
FROM lake_backup
GROUP BY bucket
