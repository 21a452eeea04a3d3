-- Exactly floor(0.9 n) rows of each source's latest snapshot in train, by a seeded hash order.
WITH tolerant AS (
  SELECT line_id, file_name, t, json_extract_string(t, '$.text') AS text, json_extract(t, '$.meta')::VARCHAR AS meta_json
  FROM (SELECT line_id, file_name, regexp_replace(line, '^[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t FROM export_lines)
  WHERE t <> '' AND json_valid(t) AND json_type(t) = 'OBJECT' AND coalesce(json_type(t, '$.text') = 'VARCHAR', false)
), files AS (
  SELECT file_name, max(written_at) AS t, CASE WHEN starts_with(file_name, 'med_abstracts_') THEN 'med_abstracts'
            WHEN starts_with(file_name, 'web_crawl_') THEN 'web_crawl'
            WHEN starts_with(file_name, 'code_repos_') THEN 'code_repos'
            WHEN starts_with(file_name, 'encyclopedia_') THEN 'encyclopedia' END AS source
  FROM export_lines GROUP BY file_name
), best AS (
  SELECT source, file_name FROM files
  WHERE source IS NOT NULL AND NOT ends_with(regexp_replace(file_name, '\.[^.]*$', ''), '_progress')
  QUALIFY row_number() OVER (PARTITION BY source ORDER BY t DESC, file_name DESC) = 1
), rows AS (
  SELECT b.source, t.line_id,
         row_number() OVER (PARTITION BY b.source ORDER BY sha256('42:split:' || t.line_id), t.line_id) - 1 AS pos,
         count(*) OVER (PARTITION BY b.source) AS n
  FROM tolerant t JOIN best b USING (file_name)
)
SELECT source, line_id, CASE WHEN pos < floor(0.9 * n) THEN 'train' ELSE 'validation' END AS split FROM rows
