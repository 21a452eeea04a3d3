-- Each file's different texts against those of the file before it.
WITH files AS (
  SELECT file_name, max(written_at) AS t, CASE WHEN starts_with(file_name, 'med_abstracts_') THEN 'med_abstracts'
            WHEN starts_with(file_name, 'web_crawl_') THEN 'web_crawl'
            WHEN starts_with(file_name, 'code_repos_') THEN 'code_repos'
            WHEN starts_with(file_name, 'encyclopedia_') THEN 'encyclopedia' END AS source
  FROM export_lines GROUP BY file_name
), tolerant AS (
  SELECT line_id, file_name, j->>'$.text' AS text
  FROM (SELECT line_id, file_name, line AS j FROM export_lines WHERE json_valid(line))
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR'
), runs AS (
  SELECT source, file_name, lag(file_name) OVER (PARTITION BY source ORDER BY t, file_name) AS previous_file
  FROM files WHERE source IS NOT NULL AND NOT ends_with(regexp_replace(file_name, '\.[^.]*$', ''), '_progress')
), texts AS (SELECT DISTINCT file_name, text FROM tolerant),
sizes AS (SELECT file_name, count(*) AS n FROM texts GROUP BY file_name),
both_have AS (
  SELECT r.file_name, count(*) AS n FROM runs r JOIN texts a ON a.file_name = r.file_name JOIN texts b ON b.file_name = r.previous_file AND b.text = a.text
  GROUP BY r.file_name
)
SELECT source, r.file_name, previous_file, coalesce(s.n, 0) AS texts, coalesce(s.n, 0) - coalesce(k.n, 0) AS added,
       coalesce(k.n, 0) AS kept, coalesce(p.n, 0) - coalesce(k.n, 0) AS dropped
FROM runs r LEFT JOIN sizes s ON s.file_name = r.file_name LEFT JOIN sizes p ON p.file_name = r.previous_file LEFT JOIN both_have k ON k.file_name = r.file_name
