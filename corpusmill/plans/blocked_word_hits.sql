-- Occurrences and documents per source and blocked word.
WITH words AS (
  SELECT DISTINCT lower(word) AS w FROM blocked_words WHERE word IS NOT NULL AND word <> ''
), pat AS (
  SELECT '(?i)(?:^|[^\pL\pN_])(' || string_agg(w, '|' ORDER BY length(w) DESC, w) || ')(?:[^\pL\pN_]|$)' AS p FROM words
), d AS (
  SELECT row_number() OVER () AS rid, record_id, dataset, regexp_replace(coalesce(text, ''), '([^\pL\pN_])', '\1\1', 'g') AS dbl,
         len(regexp_extract_all(coalesce(text, ''), '[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS words
  FROM raw_docs
), m AS (
  SELECT rid, record_id, dataset, words, regexp_extract_all(dbl, p, 1) AS found FROM d, pat
), u AS (
  SELECT rid, dataset, lower(unnest(found)) AS word FROM m
)
SELECT dataset, word, count(*)::BIGINT AS hits, count(DISTINCT rid)::BIGINT AS docs FROM u GROUP BY dataset, word
