-- Tokens before bucketing, records after, configured buckets and shards per source.
WITH RECURSIVE ordered AS (
  SELECT source, bucket, doc_id, 4 * n AS size,
         row_number() OVER (PARTITION BY source, bucket ORDER BY sha256('42:bucket:' || bucket || ':' || doc_id), doc_id) - 1 AS pos
  FROM (SELECT doc_id, source, n, (CASE WHEN n BETWEEN 0 AND 128 THEN 0 WHEN n BETWEEN 129 AND 256 THEN 1 WHEN n BETWEEN 257 AND 512 THEN 2
                 WHEN n BETWEEN 513 AND 1024 THEN 3 WHEN n BETWEEN 1025 AND 1000000000 THEN 4 END)::INTEGER AS bucket FROM (SELECT doc_id, source, len(tokens)::BIGINT AS n FROM encoded_docs))
  WHERE bucket IS NOT NULL
), walk AS (
  SELECT source, bucket, doc_id, pos, 0 AS shard, size AS used FROM ordered WHERE pos = 0
  UNION ALL
  SELECT o.source, o.bucket, o.doc_id, o.pos,
         CASE WHEN w.used > 0 AND w.used + o.size > 104857600 THEN w.shard + 1 ELSE w.shard END,
         CASE WHEN w.used > 0 AND w.used + o.size > 104857600 THEN o.size ELSE w.used + o.size END
  FROM walk w JOIN ordered o ON o.source = w.source AND o.bucket = w.bucket AND o.pos = w.pos + 1
), counts AS (
  SELECT source, bucket, shard, count(*) AS n FROM walk GROUP BY ALL
), fold AS (
  SELECT source, bucket, max(shard) AS last,
         max(n) FILTER (WHERE shard = 0) AS first_n, arg_max(n, shard) AS last_n, count(*) AS shards
  FROM counts GROUP BY ALL
), merged AS (
  SELECT w.source, w.bucket, w.doc_id,
         (CASE WHEN f.shards >= 2 AND f.last_n < f.first_n // 2 AND w.shard = f.last THEN w.shard - 1 ELSE w.shard END)::INTEGER AS shard
  FROM walk w JOIN fold f USING (source, bucket)
)
SELECT e.source, e.total_tokens, coalesce(b.total_records, 0)::BIGINT AS total_records, 5 AS buckets,
       coalesce(s.shards, 0)::BIGINT AS shards
FROM (SELECT source, sum(len(tokens))::BIGINT AS total_tokens FROM encoded_docs GROUP BY source) e
LEFT JOIN (SELECT source, count(*) AS total_records FROM merged GROUP BY source) b USING (source)
LEFT JOIN (SELECT source, count(DISTINCT (bucket, shard)) AS shards FROM merged GROUP BY source) s USING (source)
