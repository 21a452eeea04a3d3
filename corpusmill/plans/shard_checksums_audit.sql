-- Stored shard files against the manifest entry written last.
WITH valid AS (
  SELECT file, source, lower(file_sha256) AS sha, count(*) OVER (PARTITION BY file) AS entries
  FROM stored_manifest
  QUALIFY row_number() OVER (PARTITION BY file ORDER BY written_at DESC, lower(file_sha256) DESC, source DESC) = 1
), stored AS (
  SELECT file, sha256(content) AS actual FROM stored_files
)
SELECT file, source, sha AS recorded_sha256, actual AS actual_sha256, coalesce(entries, 0)::BIGINT AS entries,
       CASE WHEN entries IS NULL THEN 'unlisted' WHEN actual IS NULL THEN 'missing' WHEN actual = sha THEN 'ok' ELSE 'mismatch' END AS status
FROM stored FULL JOIN valid USING (file)
