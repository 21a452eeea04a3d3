-- url and license must be present with non-empty values.
SELECT record_id, dataset, ok AS passed, CASE WHEN NOT ok THEN 'missing_metadata' END AS reason
FROM (
  SELECT record_id, dataset,
         metadata IS NOT NULL AND coalesce(metadata['url'], '') <> '' AND coalesce(metadata['license'], '') <> '' AS ok
  FROM raw_docs)
