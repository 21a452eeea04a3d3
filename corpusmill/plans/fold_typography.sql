-- Curly quotes and en/em dashes become ASCII.
SELECT record_id, translate(text, '‘’“”–—', '''''""--') AS text_ascii
FROM raw_docs
