-- Three left-to-right punctuation-spacing passes.
SELECT record_id, regexp_replace(regexp_replace(regexp_replace(text, '([,.!?;:])([^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000})\]}])', '\1 \2', 'g'), '[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([(\[{])', '\1', 'g'), '([^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}(\[{])([,.!?;:)\]}])', '\1 \2', 'g') AS text_spaced
FROM raw_docs
