-- The last line of every progress file against the curated file that it names.
WITH state AS (
  SELECT file_name, arg_max(line, line_id) AS line FROM export_lines WHERE ends_with(file_name, '_progress.json') GROUP BY file_name
), typed AS (
  SELECT file_name, CASE WHEN json_valid(line) THEN line::JSON END AS j FROM state
), usable AS (
  SELECT file_name, j->>'$.output_file' AS output_file, try_cast(j->>'$.record_count' AS DOUBLE)::BIGINT AS record_count FROM typed
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.output_file') = 'VARCHAR' AND j->>'$.output_file' <> ''
    AND json_type(j, '$.record_count') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND try_cast(j->>'$.record_count' AS DOUBLE) = floor(try_cast(j->>'$.record_count' AS DOUBLE)) AND try_cast(j->>'$.record_count' AS DOUBLE) > 0
), counted AS (
  SELECT u.*, (SELECT count(*) FROM export_lines e WHERE e.file_name = u.output_file) AS found_lines FROM usable u
)
SELECT s.file_name AS progress_file, output_file, record_count, found_lines,
       CASE WHEN output_file IS NULL THEN 'new' WHEN found_lines = 0 THEN 'missing' WHEN found_lines < record_count THEN 'restart' ELSE 'resume' END AS action
FROM state s LEFT JOIN counted USING (file_name)
