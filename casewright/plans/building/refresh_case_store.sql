WITH published AS (
    SELECT dataset, variant, count(*) AS n, coalesce(sum(length(prompt)), 0)::BIGINT AS chars
    FROM published_cases
    GROUP BY ALL
), rebuilt AS (
    SELECT dataset, variant, count(*) AS n, coalesce(sum(length(prompt)), 0)::BIGINT AS chars
    FROM (
        SELECT 'tactic_prompts_by_language' AS dataset, variant, prompt
        FROM ${tactic_prompts_by_language}
        UNION ALL
        SELECT 'injection_cases_by_language', variant, prompt FROM ${injection_cases_by_language}
    )
    GROUP BY ALL
)
SELECT dataset,
       variant,
       CASE WHEN rebuilt.n IS NULL THEN 'kept' WHEN published.n IS NULL THEN 'added'
            ELSE 'replaced' END AS status,
       coalesce(published.n, 0) AS rows_before,
       coalesce(rebuilt.n, published.n) AS rows_after,
       coalesce(rebuilt.chars, published.chars) AS prompt_chars
FROM published FULL JOIN rebuilt USING (dataset, variant)
