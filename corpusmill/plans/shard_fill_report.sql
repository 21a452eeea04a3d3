-- Fill of recorded shards relative to the cap, per source and bucket.
WITH files AS (
  SELECT file, any_value(source) AS source, any_value(bucket) AS bucket FROM shard_manifest GROUP BY file
), per_file AS (
  SELECT file, count(*) AS rows, sum(length) AS tokens FROM shard_index GROUP BY file
), fills AS (
  SELECT f.source, f.bucket, p.rows, 4.0 * p.tokens / 104857600 AS fill FROM files f JOIN per_file p USING (file)
)
SELECT source, bucket, count(*)::BIGINT AS shards, sum(rows)::BIGINT AS rows, min(fill)::DOUBLE AS min_fill,
       avg(fill)::DOUBLE AS avg_fill, max(fill)::DOUBLE AS max_fill, count(*) FILTER (WHERE fill > 1)::BIGINT AS over_cap
FROM fills GROUP BY source, bucket
