SELECT nullif(mutated_prompt, '') AS prompt, 'PT0001 Overt Instruction' AS category, subcategory
FROM raw_tactics LEFT JOIN ${tactic_names} USING (mitre_category)
WHERE source_name = 'tactics'
