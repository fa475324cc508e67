SELECT dataset,
       variant,
       subcategory,
       count(*) AS n_rows,
       count(*) FILTER (prompt IS NULL OR prompt = '') AS n_no_prompt,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset, variant) AS share
FROM published_cases
GROUP BY 1, 2, 3
