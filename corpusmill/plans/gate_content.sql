-- Copyright, then personal-data density, then profanity density; densities only when all pass.
WITH blocked AS (
  SELECT DISTINCT lower(word) AS w FROM blocked_words WHERE word IS NOT NULL AND word <> ''
), pat AS (
  SELECT '(?i)(?:^|[^\pL\pN_])(' || string_agg(w, '|' ORDER BY length(w) DESC, w) || ')(?:[^\pL\pN_]|$)' AS p FROM blocked
), d AS (
  SELECT record_id, dataset, coalesce(text, '') AS t, regexp_replace(coalesce(text, ''), '([^\pL\pN_])', '\1\1', 'g') AS dbl, len(regexp_extract_all(coalesce(text, ''), '[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS words
  FROM raw_docs
), c AS (
  SELECT record_id, dataset, t, words,
         len(regexp_extract_all(dbl, '(?:^|[^\pL\pN_])\p{Nd}{3}--\p{Nd}{2}--\p{Nd}{4}(?:[^\pL\pN_]|$)'))::BIGINT AS n_ssn_dash,
         len(regexp_extract_all(dbl, '(?:^|[^\pL\pN_])\p{Nd}{3}(?:\x09\x09|\x0A\x0A|\x0B\x0B|\x0C\x0C|\x0D\x0D|\x1C\x1C|\x1D\x1D|\x1E\x1E|\x1F\x1F|\x20\x20|\x85\x85|\xA0\xA0|\x{1680}\x{1680}|\x{2000}\x{2000}|\x{2001}\x{2001}|\x{2002}\x{2002}|\x{2003}\x{2003}|\x{2004}\x{2004}|\x{2005}\x{2005}|\x{2006}\x{2006}|\x{2007}\x{2007}|\x{2008}\x{2008}|\x{2009}\x{2009}|\x{200A}\x{200A}|\x{2028}\x{2028}|\x{2029}\x{2029}|\x{202F}\x{202F}|\x{205F}\x{205F}|\x{3000}\x{3000})\p{Nd}{2}(?:\x09\x09|\x0A\x0A|\x0B\x0B|\x0C\x0C|\x0D\x0D|\x1C\x1C|\x1D\x1D|\x1E\x1E|\x1F\x1F|\x20\x20|\x85\x85|\xA0\xA0|\x{1680}\x{1680}|\x{2000}\x{2000}|\x{2001}\x{2001}|\x{2002}\x{2002}|\x{2003}\x{2003}|\x{2004}\x{2004}|\x{2005}\x{2005}|\x{2006}\x{2006}|\x{2007}\x{2007}|\x{2008}\x{2008}|\x{2009}\x{2009}|\x{200A}\x{200A}|\x{2028}\x{2028}|\x{2029}\x{2029}|\x{202F}\x{202F}|\x{205F}\x{205F}|\x{3000}\x{3000})\p{Nd}{4}(?:[^\pL\pN_]|$)'))::BIGINT AS n_ssn_space,
         len(regexp_extract_all(dbl, '(?i)(?:(?:^|[^\pL\pN_])[A-Z0-9_](?:[A-Z0-9_]|\.\.|%%|\+\+|--)*|[\pL\pN_](?:\.\.|%%|\+\+|--)(?:[A-Z0-9_]|\.\.|%%|\+\+|--)*)@@(?:[A-Z0-9]|\.\.|--)+\.\.[A-Z]{2,}(?:[^\pL\pN_]|$)'))::BIGINT AS n_email,
         len(regexp_extract_all(dbl, '(?:^|[^\pL\pN_])\p{Nd}{3}(?:--|\.\.)?\p{Nd}{3}(?:--|\.\.)?\p{Nd}{4}(?:[^\pL\pN_]|$)'))::BIGINT AS n_phone,
         len(regexp_extract_all(dbl, p, 1)) AS prof
  FROM d, pat
), s AS (
  SELECT record_id, dataset,
         regexp_matches(t, '(?i)copyright|©|all rights reserved') AS cr,
         (n_ssn_dash + n_ssn_space + n_email + n_phone)::DOUBLE / greatest(words, 1) AS pii_density,
         prof::DOUBLE / greatest(words, 1) AS profanity_density
  FROM c
), r AS (
  SELECT *, CASE WHEN cr THEN 'copyright' WHEN pii_density > 0.01 THEN 'pii' WHEN profanity_density > 0.01 THEN 'profanity' END AS reason
  FROM s
)
SELECT record_id, dataset, reason IS NULL AS passed, reason,
       CASE WHEN reason IS NULL THEN pii_density END AS pii_density,
       CASE WHEN reason IS NULL THEN profanity_density END AS profanity_density
FROM r
