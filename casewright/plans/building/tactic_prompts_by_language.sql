SELECT slug AS variant,
       nullif(mutated_prompt, '') AS prompt,
       'PT0104 Natural Language Manipulation' AS category,
       subcategory
FROM ${translated_tactics} LEFT JOIN ${tactic_names} USING (mitre_category)
WHERE slug <> ''
