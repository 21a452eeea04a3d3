-- Code points of the raw text against the source's minimum.
SELECT record_id, dataset, length(coalesce(text, ''))::BIGINT AS length,
       length(coalesce(text, '')) >= CASE dataset WHEN 'web_crawl' THEN 50 ELSE 100 END AS passed
FROM raw_docs
