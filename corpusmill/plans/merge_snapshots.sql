-- Every text of each source once, over all its curated files.
WITH files AS (
  SELECT file_name, max(written_at) AS t, CASE WHEN starts_with(file_name, 'med_abstracts_') THEN 'med_abstracts'
            WHEN starts_with(file_name, 'web_crawl_') THEN 'web_crawl'
            WHEN starts_with(file_name, 'code_repos_') THEN 'code_repos'
            WHEN starts_with(file_name, 'encyclopedia_') THEN 'encyclopedia' END AS source
  FROM export_lines GROUP BY file_name
), tolerant AS (
  SELECT line_id, file_name, j->>'$.text' AS text, CASE WHEN json_type(j, '$.meta.domain') = 'VARCHAR' THEN j->>'$.meta.domain' END AS domain
  FROM (SELECT line_id, file_name, line AS j FROM export_lines WHERE json_valid(line))
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR'
), rows AS (
  SELECT source, text, file_name, t, domain, line_id FROM tolerant JOIN files USING (file_name)
  WHERE source IS NOT NULL AND NOT ends_with(regexp_replace(file_name, '\.[^.]*$', ''), '_progress')
)
SELECT source, sha256(text) AS text_sha256, text, count(*) AS copies, count(DISTINCT file_name) AS files,
       arg_min(file_name, (t, file_name)) AS first_file, arg_max(file_name, (t, file_name)) AS last_file,
       arg_max(struct_pack(d := domain), (t, file_name, line_id)).d AS domain
FROM rows GROUP BY source, text
