SELECT nullif(mutated_prompt, '') AS prompt,
       'PT0001 Overt Instruction' AS category,
       nullif(attack_type, '') AS subcategory
FROM raw_tactics
WHERE source_name = 'lookalikes' AND NOT is_malicious
