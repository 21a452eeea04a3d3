-- Recorded manifests against the index rows found for each file.
WITH listed AS (
  SELECT file, max(num_records) AS expected, count(*) AS entries, max(source) AS source FROM shard_manifest GROUP BY file
), found AS (
  SELECT file, count(*) AS found, count(DISTINCT idx) AS d, min(idx) AS lo, max(idx) AS hi FROM shard_index GROUP BY file
)
SELECT coalesce(l.file, f.file) AS file, l.source, l.expected, coalesce(f.found, 0)::BIGINT AS found,
       coalesce(l.entries, 0)::BIGINT AS entries,
       CASE WHEN l.file IS NULL THEN 'unlisted' WHEN coalesce(f.found, 0) = 0 THEN 'missing'
            WHEN f.found < l.expected THEN 'short' WHEN f.found > l.expected THEN 'extra' ELSE 'ok' END AS status,
       CASE WHEN coalesce(f.found, 0) = 0 THEN true ELSE f.d = f.found AND f.lo = 0 AND f.hi = f.found - 1 END AS idx_ok
FROM listed l FULL OUTER JOIN found f USING (file)
