WITH files AS (
    SELECT dataset, variant, count(*) AS size, count(DISTINCT system_prompt) AS n_system_prompts
    FROM published_cases
    GROUP BY ALL
)
SELECT dataset,
       polarity,
       regime,
       count(DISTINCT variant) AS n_files,
       count(case_id) AS n_rows,
       min(size) AS min_rows,
       max(size) AS max_rows,
       count(DISTINCT subcategory) AS n_subcategories,
       CASE coalesce(max(n_system_prompts), 0) WHEN 0 THEN 'none' WHEN 1 THEN 'fixed'
            ELSE 'per_row' END AS system_prompts,
       count(messages) > 0 AS has_messages
FROM published_cases JOIN files USING (dataset, variant) FULL JOIN dataset_catalog USING (dataset)
GROUP BY 1, 2, 3
