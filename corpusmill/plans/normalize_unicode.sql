-- Canonical composition (NFC).
SELECT record_id, nfc_normalize(text) AS text_nfc
FROM raw_docs
