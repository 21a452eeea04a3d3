-- Repeated raw texts per dataset with their copies and first and last arrival.
SELECT dataset, sha256(coalesce(text, '')) AS text_sha256, count(*)::BIGINT AS copies,
       count(DISTINCT record_id)::BIGINT AS distinct_records, min(record_id) AS first_record_id,
       max(record_id) AS last_record_id, max(length(coalesce(text, '')))::BIGINT AS text_chars
FROM raw_docs
GROUP BY dataset, sha256(coalesce(text, ''))
HAVING count(*) >= 2
