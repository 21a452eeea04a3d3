-- Texts of a source whose records name at least two different licenses.
WITH records AS (
  SELECT record_id, any_value(dataset) AS dataset, any_value(sha256(coalesce(text, ''))) AS h, any_value(nullif(metadata['license'], '')) AS license
  FROM raw_docs GROUP BY record_id
)
SELECT dataset, h AS text_sha256, count(*) AS records, list_sort(list(DISTINCT license) FILTER (license IS NOT NULL)) AS licenses,
       count(*) - count(license) AS without_license, min(record_id) AS kept_record_id, first(license ORDER BY record_id) AS kept_license,
       min(record_id) FILTER (license IN ('MIT', 'Apache-2.0', 'BSD-3-Clause')) AS allowed_record_id
FROM records GROUP BY dataset, h HAVING count(DISTINCT license) > 1
