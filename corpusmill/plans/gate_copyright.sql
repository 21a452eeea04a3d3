-- Texts with a copyright marker anywhere, ignoring case, are rejected.
SELECT record_id, dataset, NOT regexp_matches(coalesce(text, ''), '(?i)copyright|©|all rights reserved') AS passed
FROM raw_docs
