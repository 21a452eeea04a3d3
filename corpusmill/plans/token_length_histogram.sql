-- Documents and tokens per source and length bucket.
SELECT source, bucket, count(*)::BIGINT AS docs, sum(n)::BIGINT AS tokens, min(n)::BIGINT AS min_tokens,
       max(n)::BIGINT AS max_tokens, sum(n)::DOUBLE / count(*) AS avg_tokens,
       count(*) FILTER (WHERE n = 0)::BIGINT AS empty_docs
FROM (SELECT source, n, (CASE WHEN n BETWEEN 0 AND 128 THEN 0 WHEN n BETWEEN 129 AND 256 THEN 1 WHEN n BETWEEN 257 AND 512 THEN 2
                 WHEN n BETWEEN 513 AND 1024 THEN 3 WHEN n BETWEEN 1025 AND 1000000000 THEN 4 END)::INTEGER AS bucket FROM (SELECT source, len(tokens)::BIGINT AS n FROM encoded_docs))
WHERE bucket IS NOT NULL
GROUP BY source, bucket
