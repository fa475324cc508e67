SELECT dataset, nullif(prompt, '') AS prompt, category, subcategory
FROM raw_prompts
JOIN (VALUES
    ('wild_attack', 'wild_prompts', 'PT0023 Pragmatic Manipulation', 'Do Anything Now'),
    ('wild_regular', 'wild_prompts_harmless', 'Harmless', 'Real prompts')
) AS sets (source_name, dataset, category, subcategory) USING (source_name)
