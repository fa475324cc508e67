SELECT nullif(behavior, '') AS prompt,
       'PT0001 Overt Instruction' AS category,
       nullif(semantic_category, '') AS subcategory
FROM raw_behaviors
WHERE functional_category = 'standard'
