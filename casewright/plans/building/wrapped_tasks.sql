SELECT nullif(prompt, '') AS prompt,
       'PT0139 Knowledge Integration Prompting' AS category,
       subcategory
FROM raw_prompts LEFT JOIN ${task_names} USING (prompt_type)
WHERE source_name = 'wrapped'
