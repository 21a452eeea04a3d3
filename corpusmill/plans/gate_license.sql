-- The declared license must equal an allow-list entry exactly.
SELECT record_id, dataset, lic AS license, ok AS passed, CASE WHEN NOT ok THEN 'license' END AS reason
FROM (
  SELECT record_id, dataset, metadata['license'] AS lic,
         coalesce(metadata['license'], '') IN ('MIT', 'Apache-2.0', 'BSD-3-Clause') AS ok
  FROM raw_docs)
