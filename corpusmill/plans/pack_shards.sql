-- Next-fit packing at four bytes per token, walked in shuffle order.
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
)
SELECT source, bucket, doc_id, shard::INTEGER AS shard FROM walk
