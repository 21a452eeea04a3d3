-- ASCII controls other than tab, LF and CR are deleted.
SELECT record_id, regexp_replace(text, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]', '', 'g') AS text_clean
FROM raw_docs
