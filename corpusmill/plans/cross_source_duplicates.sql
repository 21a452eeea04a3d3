-- Different texts that both of two sources have.
WITH texts AS (SELECT DISTINCT dataset, coalesce(text, '') AS text FROM raw_docs),
     sizes AS (SELECT dataset, count(*) AS n FROM texts GROUP BY dataset)
SELECT a.dataset AS source_a, b.dataset AS source_b, count(y.text) AS shared_texts, coalesce(sum(length(y.text)), 0)::BIGINT AS shared_chars,
       count(y.text) / any_value(a.n) AS share_a, count(y.text) / any_value(b.n) AS share_b
FROM sizes a JOIN sizes b ON a.dataset < b.dataset
JOIN texts x ON x.dataset = a.dataset
LEFT JOIN texts y ON y.dataset = b.dataset AND y.text = x.text
GROUP BY ALL
