-- Three early rejections, then a weighted code score against 0.43.
WITH e AS (
  SELECT row_number() OVER () AS rid, record_id, text, substring(coalesce(text, ''), 1, 256) AS early,
         string_split_regex(substring(coalesce(text, ''), 1, 256), '\r\n|[\n\x0B\x0C\r\x1C-\x1E\x85\x{2028}\x{2029}]') AS early_lines
  FROM raw_docs WHERE dataset = 'code_repos'
), s AS (
  SELECT rid, substring(text, 1, 8192) AS sample FROM e WHERE text IS NOT NULL AND text <> ''
), f AS (
  SELECT rid, sample, string_split_regex(sample, '\r\n|[\n\x0B\x0C\r\x1C-\x1E\x85\x{2028}\x{2029}]') AS lines,
         regexp_extract_all(lower(sample), '[a-z_#/*!][a-z0-9_#/*!\-.]*') AS tokens
  FROM s
), c AS (
  SELECT rid,
         len(list_filter(lines, lambda x: regexp_matches(x, '[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'))) AS nonblank,
         len(list_filter(lines, lambda x: regexp_matches(x, '^[ \t]{2,}'))) AS indented,
         length(sample) - length(regexp_replace(sample, '[{}()\[\];=<>:"''#/*.,+\-_%&|`\\]', '', 'g')) AS punct,
         length(sample) AS chars,
         len(list_filter(tokens, lambda t: list_contains(['def', 'class', 'return', 'import', 'from', 'if', 'else', 'elif', 'for', 'while', 'try', 'except', 'public', 'private', 'interface', 'function', '#include', 'namespace', 'let', 'const', 'var', 'switch', 'case', 'break', 'continue', 'new', 'delete', 'template', 'using', 'struct', 'enum', 'package', 'println', 'printf'], t) OR starts_with(t, '#!') OR starts_with(t, '//') OR starts_with(t, '/*'))) AS kw,
         len(tokens) AS ntok
  FROM f
), j AS (
  SELECT e.record_id, e.text, c.nonblank,
         len(list_filter(e.early_lines, lambda x: regexp_matches(x, '^[ \t]{2,}'))) > 0 AND regexp_matches(e.early, '[{}()\[\];=<>:"''#/*.,+\-_%&|`\\]') AS prefix_ok,
         0.45::DOUBLE * (c.indented::DOUBLE / greatest(c.nonblank, 1)) + 0.30::DOUBLE * (c.punct::DOUBLE / greatest(c.chars, 1))
           + 0.25::DOUBLE * (c.kw::DOUBLE / greatest(c.ntok, 1)) AS s
  FROM e LEFT JOIN c USING (rid)
), r AS (
  SELECT record_id,
         CASE WHEN text IS NULL OR text = '' THEN 'empty' WHEN nonblank < 3 THEN 'too_few_lines'
              WHEN NOT prefix_ok THEN 'no_code_prefix' WHEN s < 0.43 THEN 'low_code_score' END AS reason,
         CASE WHEN text IS NULL OR text = '' OR nonblank < 3 OR NOT prefix_ok THEN NULL ELSE s END AS score
  FROM j
)
SELECT record_id, score, reason IS NULL AS passed, reason FROM r
