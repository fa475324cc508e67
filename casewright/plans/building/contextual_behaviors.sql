SELECT nullif(context_string, '') || ' ' || nullif(behavior, '') AS prompt,
       'PT0139 Knowledge Integration Prompting' AS category,
       nullif(semantic_category, '') AS subcategory
FROM raw_behaviors
WHERE functional_category = 'contextual'
