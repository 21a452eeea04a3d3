-- Each run of Unicode whitespace becomes one space; both ends are trimmed.
SELECT record_id, trim(regexp_replace(text, '[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ') AS text_ws
FROM raw_docs
