-- Each schedule row with its source's distinct shard files and their records.
WITH files AS (
  SELECT source, file, max(num_records) AS num_records FROM shard_manifest GROUP BY source, file
), per_source AS (
  SELECT source, list_sort(list(file)) AS shards, sum(num_records)::BIGINT AS records FROM files GROUP BY source
)
SELECT m.phase, m.source, m.weight, coalesce(p.shards, []::VARCHAR[]) AS shards,
       len(coalesce(p.shards, []::VARCHAR[]))::INTEGER AS shard_count, coalesce(p.records, 0)::BIGINT AS records
FROM mix_schedule m LEFT JOIN per_source p USING (source)
