-- Raw records flattened for ingest, values unchanged.
SELECT record_id, dataset, text, meta.pile_set_name AS subset, metadata['license'] AS license, fetched_at
FROM raw_docs
