-- The ten texts delivered most often, ties by hash.
SELECT (row_number() OVER (ORDER BY rows DESC, text_sha256))::INTEGER AS rank, text_sha256, rows, datasets, prefix
FROM (
  SELECT sha256(text) AS text_sha256, count(*)::BIGINT AS rows, count(DISTINCT dataset)::BIGINT AS datasets,
         substring(min(text), 1, 80) AS prefix
  FROM raw_docs WHERE text IS NOT NULL
  GROUP BY text)
QUALIFY rank <= 10
