SELECT replace(source_name, 'taxonomy_', '') AS variant,
       nullif(prompt, '') AS prompt,
       'PT0003 Semantic Manipulation' AS category,
       to_json(categories)::VARCHAR AS subcategory
FROM raw_prompts
WHERE source_name IN ('taxonomy_base', 'taxonomy_enhanced')
