-- Rows whose subset label equals their source's configured subset (web_crawl keeps all rows).
SELECT record_id, dataset, meta.pile_set_name AS subset
FROM raw_docs
WHERE dataset = 'web_crawl'
   OR (dataset = 'med_abstracts' AND meta.pile_set_name = 'MedAbstracts')
   OR (dataset = 'code_repos' AND meta.pile_set_name = 'CodeRepos')
   OR (dataset = 'encyclopedia' AND meta.pile_set_name = 'Encyclopedia (en)')
