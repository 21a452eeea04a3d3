-- Code cleanup: unify line ends, delete NUL, drop trailing blank lines.
SELECT record_id,
       regexp_replace(replace(regexp_replace(text, '\r\n?', chr(10), 'g'), chr(0), ''), '(?:\A|\n)[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\z', '') AS text_code
FROM raw_docs
WHERE dataset = 'code_repos'
