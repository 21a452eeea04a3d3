-- Tokens available per source and the largest phase each source can supply at its weight.
WITH avail AS (
  SELECT f.source, sum(i.length)::BIGINT AS tokens
  FROM (SELECT DISTINCT source, file FROM shard_manifest) f JOIN shard_index i USING (file)
  GROUP BY f.source
), shares AS (
  SELECT phase, source, weight / sum(weight) OVER (PARTITION BY phase) AS weight_share FROM mix_schedule
), rows AS (
  SELECT s.phase, s.source, s.weight_share, coalesce(a.tokens, 0)::BIGINT AS tokens_available,
         CASE WHEN s.weight_share <> 0 THEN coalesce(a.tokens, 0)::DOUBLE / s.weight_share END AS supportable_tokens
  FROM shares s LEFT JOIN avail a USING (source)
)
SELECT *, min(supportable_tokens) OVER (PARTITION BY phase) AS phase_limit FROM rows
