-- Row counts, repeated deliveries, missing or blank texts and sizes per source.
SELECT dataset, count(*)::BIGINT AS rows, count(DISTINCT record_id)::BIGINT AS records,
       count(*) FILTER (WHERE text IS NULL)::BIGINT AS null_texts,
       count(*) FILTER (WHERE text IS NOT NULL AND regexp_full_match(text, '[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))::BIGINT AS blank_texts,
       min(length(text))::BIGINT AS min_chars, max(length(text))::BIGINT AS max_chars,
       avg(length(text))::DOUBLE AS avg_chars, coalesce(sum(strlen(text)), 0)::BIGINT AS utf8_bytes
FROM raw_docs
GROUP BY dataset
