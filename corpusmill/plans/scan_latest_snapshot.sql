-- Lines of each source's newest curated file (progress files ignored).
WITH files AS (
  SELECT file_name, max(written_at) AS t, CASE WHEN starts_with(file_name, 'med_abstracts_') THEN 'med_abstracts'
            WHEN starts_with(file_name, 'web_crawl_') THEN 'web_crawl'
            WHEN starts_with(file_name, 'code_repos_') THEN 'code_repos'
            WHEN starts_with(file_name, 'encyclopedia_') THEN 'encyclopedia' END AS source
  FROM export_lines GROUP BY file_name
), best AS (
  SELECT source, file_name FROM files
  WHERE source IS NOT NULL AND NOT ends_with(regexp_replace(file_name, '\.[^.]*$', ''), '_progress')
  QUALIFY row_number() OVER (PARTITION BY source ORDER BY t DESC, file_name DESC) = 1
)
SELECT b.source, l.file_name, l.line_id, l.line FROM export_lines l JOIN best b USING (file_name)
