-- Medical documents by lexicon density bin, with passes and mean categories.
WITH terms AS (
  SELECT DISTINCT category, lower(term) AS term FROM domain_terms
), docs AS (
  SELECT row_number() OVER () AS rid, record_id,
         regexp_replace(lower(coalesce(text, '')), '[^a-z0-9\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', ' ', 'g') AS clean
  FROM raw_docs WHERE dataset = 'med_abstracts'
), hits AS (
  -- Every non-word character is doubled in text and term, so a bounded match can consume one
  -- copy on each side and a neighbouring occurrence still finds the other.
  SELECT d.rid, t.category,
         len(regexp_extract_all(regexp_replace(d.clean, '([^a-z0-9])', '\1\1', 'g'),
             '(?:^|[^a-z0-9_])' || regexp_replace(t.term, '([^a-z0-9])', '\1\1', 'g') || '(?:[^a-z0-9_]|$)')) AS n
  FROM docs d, terms t
), per_cat AS (
  SELECT rid, category, sum(n)::BIGINT AS hits FROM hits GROUP BY rid, category HAVING sum(n) > 0
), gate AS (
  SELECT d.rid, d.record_id, len(regexp_extract_all(d.clean, '[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::BIGINT AS word_count,
         coalesce(sum(p.hits), 0)::BIGINT AS total_medical_terms, count(p.category)::BIGINT AS category_score
  FROM docs d LEFT JOIN per_cat p USING (rid)
  GROUP BY d.rid, d.record_id, d.clean
), verdict AS (
  SELECT record_id, word_count, total_medical_terms, category_score,
         CASE WHEN word_count > 0 THEN total_medical_terms::DOUBLE / word_count END AS medical_density,
         CASE WHEN word_count = 0 THEN 'no_words'
              WHEN NOT (total_medical_terms >= 3 AND total_medical_terms::DOUBLE / word_count >= 0.05 AND category_score >= 2)
              THEN 'low_domain_score' END AS reason
  FROM gate
)
SELECT least((100 * total_medical_terms) // word_count, 20)::INTEGER AS bin, count(*)::BIGINT AS docs,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS passing, avg(category_score)::DOUBLE AS avg_categories
FROM verdict WHERE word_count > 0
GROUP BY ALL
