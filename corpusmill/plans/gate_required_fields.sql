-- text and metadata must be present and non-empty; the first failing field is named.
SELECT record_id, dataset,
       coalesce(length(text) > 0, false) AND coalesce(cardinality(metadata) > 0, false) AS passed,
       CASE WHEN NOT coalesce(length(text) > 0, false) THEN 'text'
            WHEN NOT coalesce(cardinality(metadata) > 0, false) THEN 'metadata' END AS missing
FROM raw_docs
