-- Distinct records per declared license.
SELECT dataset,
       CASE WHEN metadata['license'] IS NULL THEN '(none)' WHEN metadata['license'] = '' THEN '(empty)'
            ELSE metadata['license'] END AS license,
       count(DISTINCT record_id)::BIGINT AS records
FROM raw_docs
GROUP BY ALL
