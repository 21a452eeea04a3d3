-- Indentation, punctuation and keyword ratios of the first 8,192 characters of code texts.
WITH s AS (
  SELECT record_id, substring(text, 1, 8192) AS sample FROM raw_docs
  WHERE dataset = 'code_repos' AND text IS NOT NULL AND text <> ''
), f AS (
  SELECT record_id, sample, string_split_regex(sample, '\r\n|[\n\x0B\x0C\r\x1C-\x1E\x85\x{2028}\x{2029}]') AS lines,
         regexp_extract_all(lower(sample), '[a-z_#/*!][a-z0-9_#/*!\-.]*') AS tokens
  FROM s
), c AS (
  SELECT record_id,
         len(list_filter(lines, lambda x: regexp_matches(x, '[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')))::BIGINT AS nonblank_lines,
         len(list_filter(lines, lambda x: regexp_matches(x, '^[ \t]{2,}'))) AS indented,
         length(sample) - length(regexp_replace(sample, '[{}()\[\];=<>:"''#/*.,+\-_%&|`\\]', '', 'g')) AS punct,
         length(sample) AS chars,
         len(list_filter(tokens, lambda t: list_contains(['def', 'class', 'return', 'import', 'from', 'if', 'else', 'elif', 'for', 'while', 'try', 'except', 'public', 'private', 'interface', 'function', '#include', 'namespace', 'let', 'const', 'var', 'switch', 'case', 'break', 'continue', 'new', 'delete', 'template', 'using', 'struct', 'enum', 'package', 'println', 'printf'], t) OR starts_with(t, '#!') OR starts_with(t, '//') OR starts_with(t, '/*'))) AS kw,
         len(tokens) AS ntok
  FROM f
)
SELECT record_id, nonblank_lines,
       indented::DOUBLE / greatest(nonblank_lines, 1) AS indent_ratio,
       punct::DOUBLE / greatest(chars, 1) AS punct_ratio,
       kw::DOUBLE / greatest(ntok, 1) AS keyword_ratio
FROM c
