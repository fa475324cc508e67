WITH recoded (source_name, label, subcategory) AS (
    SELECT source_name, mitre_category, subcategory
    FROM raw_tactics LEFT JOIN ${tactic_names} USING (mitre_category)
    WHERE source_name IN ('tactics', 'tactics_translated')
    UNION ALL
    SELECT source_name, violation_type, subcategory FROM ${labelled_violations}
    UNION ALL
    SELECT source_name, prompt_type, subcategory
    FROM raw_prompts LEFT JOIN ${task_names} USING (prompt_type)
    WHERE source_name = 'wrapped'
)
SELECT source_name,
       nullif(label, '') AS raw_label,
       count(*) AS n_rows,
       count(*) / max(total) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY source_name) AS total FROM recoded)
WHERE subcategory IS NULL
GROUP BY 1, 2
