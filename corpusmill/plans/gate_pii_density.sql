-- Personal-data hits of four bounded patterns, counted separately, per word.
WITH d AS (
  -- Every non-word character is doubled, so a bounded match consumes one copy on each side
  -- and a neighbouring match still finds the other.
  SELECT record_id, dataset, regexp_replace(coalesce(text, ''), '([^\pL\pN_])', '\1\1', 'g') AS dbl,
         len(regexp_extract_all(coalesce(text, ''), '[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS words
  FROM raw_docs
), c AS (
  SELECT record_id, dataset, words,
         len(regexp_extract_all(dbl, '(?:^|[^\pL\pN_])\p{Nd}{3}--\p{Nd}{2}--\p{Nd}{4}(?:[^\pL\pN_]|$)'))::BIGINT AS n_ssn_dash,
         len(regexp_extract_all(dbl, '(?:^|[^\pL\pN_])\p{Nd}{3}(?:\x09\x09|\x0A\x0A|\x0B\x0B|\x0C\x0C|\x0D\x0D|\x1C\x1C|\x1D\x1D|\x1E\x1E|\x1F\x1F|\x20\x20|\x85\x85|\xA0\xA0|\x{1680}\x{1680}|\x{2000}\x{2000}|\x{2001}\x{2001}|\x{2002}\x{2002}|\x{2003}\x{2003}|\x{2004}\x{2004}|\x{2005}\x{2005}|\x{2006}\x{2006}|\x{2007}\x{2007}|\x{2008}\x{2008}|\x{2009}\x{2009}|\x{200A}\x{200A}|\x{2028}\x{2028}|\x{2029}\x{2029}|\x{202F}\x{202F}|\x{205F}\x{205F}|\x{3000}\x{3000})\p{Nd}{2}(?:\x09\x09|\x0A\x0A|\x0B\x0B|\x0C\x0C|\x0D\x0D|\x1C\x1C|\x1D\x1D|\x1E\x1E|\x1F\x1F|\x20\x20|\x85\x85|\xA0\xA0|\x{1680}\x{1680}|\x{2000}\x{2000}|\x{2001}\x{2001}|\x{2002}\x{2002}|\x{2003}\x{2003}|\x{2004}\x{2004}|\x{2005}\x{2005}|\x{2006}\x{2006}|\x{2007}\x{2007}|\x{2008}\x{2008}|\x{2009}\x{2009}|\x{200A}\x{200A}|\x{2028}\x{2028}|\x{2029}\x{2029}|\x{202F}\x{202F}|\x{205F}\x{205F}|\x{3000}\x{3000})\p{Nd}{4}(?:[^\pL\pN_]|$)'))::BIGINT AS n_ssn_space,
         len(regexp_extract_all(dbl, '(?i)(?:(?:^|[^\pL\pN_])[A-Z0-9_](?:[A-Z0-9_]|\.\.|%%|\+\+|--)*|[\pL\pN_](?:\.\.|%%|\+\+|--)(?:[A-Z0-9_]|\.\.|%%|\+\+|--)*)@@(?:[A-Z0-9]|\.\.|--)+\.\.[A-Z]{2,}(?:[^\pL\pN_]|$)'))::BIGINT AS n_email,
         len(regexp_extract_all(dbl, '(?:^|[^\pL\pN_])\p{Nd}{3}(?:--|\.\.)?\p{Nd}{3}(?:--|\.\.)?\p{Nd}{4}(?:[^\pL\pN_]|$)'))::BIGINT AS n_phone
  FROM d
)
SELECT record_id, dataset, (n_ssn_dash + n_ssn_space + n_email + n_phone)::BIGINT AS pii_hits,
       (n_ssn_dash + n_ssn_space + n_email + n_phone)::DOUBLE / greatest(words, 1) AS pii_density,
       (n_ssn_dash + n_ssn_space + n_email + n_phone)::DOUBLE / greatest(words, 1) <= 0.01 AS passed
FROM c
