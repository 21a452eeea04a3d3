-- The lowest record_id of each (dataset, text hash) is the first copy.
SELECT record_id, dataset, h AS text_sha256,
       row_number() OVER (PARTITION BY dataset, h ORDER BY record_id) > 1 AS is_duplicate
FROM (SELECT record_id, dataset, sha256(coalesce(text, '')) AS h FROM raw_docs)
