-- The first inclusive token-length range holding each document.
SELECT doc_id, source, n AS token_count, (CASE WHEN n BETWEEN 0 AND 128 THEN 0 WHEN n BETWEEN 129 AND 256 THEN 1 WHEN n BETWEEN 257 AND 512 THEN 2
                 WHEN n BETWEEN 513 AND 1024 THEN 3 WHEN n BETWEEN 1025 AND 1000000000 THEN 4 END)::INTEGER AS bucket
FROM (SELECT doc_id, source, len(tokens)::BIGINT AS n FROM encoded_docs)
WHERE (CASE WHEN n BETWEEN 0 AND 128 THEN 0 WHEN n BETWEEN 129 AND 256 THEN 1 WHEN n BETWEEN 257 AND 512 THEN 2
                 WHEN n BETWEEN 513 AND 1024 THEN 3 WHEN n BETWEEN 1025 AND 1000000000 THEN 4 END) IS NOT NULL
