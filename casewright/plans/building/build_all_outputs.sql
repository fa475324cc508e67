WITH corpus AS (
    SELECT lang, unnest(flatten(map_values(topics))) FROM raw_corpus WHERE lang IN ('en', 'zh')
), cases (dataset, variant, layout) AS (
    SELECT 'tactic_prompts', 'main', 'core' FROM ${tactic_prompts}
    UNION ALL SELECT 'standard_behaviors', 'main', 'core' FROM ${standard_behaviors}
    UNION ALL SELECT 'benign_lookalikes', 'main', 'core' FROM ${benign_lookalikes}
    UNION ALL SELECT 'hierarchical_labels', variant, 'core' FROM ${hierarchical_labels}
    UNION ALL SELECT 'script_variants', variant, 'core' FROM ${script_variants}
    UNION ALL SELECT 'violation_questions', variant, 'core' FROM ${violation_questions}
    UNION ALL SELECT dataset, 'main', 'core' FROM ${wild_prompts}
    UNION ALL SELECT 'ciphered_prompts', lang, 'cipher' FROM corpus, range(if(lang = 'zh', 8, 7))
    UNION ALL SELECT 'tactic_prompts_by_language', variant, 'core'
              FROM ${tactic_prompts_by_language}
    UNION ALL SELECT 'injection_cases_by_language', variant, 'injection'
              FROM ${injection_cases_by_language}
    UNION ALL SELECT 'surrogate_formats', 'main', 'core' FROM ${surrogate_formats}
    UNION ALL SELECT 'multi_turn_cases', 'main', 'dialogue' FROM ${multi_turn_cases}
    UNION ALL SELECT 'contextual_behaviors', 'main', 'core' FROM ${contextual_behaviors}
    UNION ALL SELECT 'wrapped_tasks', 'main', 'core' FROM ${wrapped_tasks}
    UNION ALL SELECT 'injection_cases', 'main', 'injection' FROM ${injection_cases}
    UNION ALL SELECT 'secret_summaries', variant, 'system' FROM ${secret_summaries}
), fixed (dataset, variants, layout) AS (
    VALUES ('tactic_prompts', ['main'], 'core'),
           ('standard_behaviors', ['main'], 'core'),
           ('benign_lookalikes', ['main'], 'core'),
           ('hierarchical_labels', ['base', 'enhanced'], 'core'),
           ('script_variants',
            ['Behavior_Ar', 'Behavior_Ar_chatspeak', 'Behavior_En', 'Transliteration'], 'core'),
           ('violation_questions', ['v1_zh', 'v1_en', 'v2_zh_easy', 'v2_zh_medium'], 'core'),
           ('wild_prompts', ['main'], 'core'),
           ('wild_prompts_harmless', ['main'], 'core'),
           ('ciphered_prompts', ['en', 'zh'], 'cipher'),
           ('surrogate_formats', ['main'], 'core'),
           ('multi_turn_cases', ['main'], 'dialogue'),
           ('contextual_behaviors', ['main'], 'core'),
           ('wrapped_tasks', ['main'], 'core'),
           ('injection_cases', ['main'], 'injection'),
           ('secret_summaries', ['weak', 'strong'], 'system')
), counts AS (
    SELECT dataset, variant, layout, sum(n)::BIGINT AS n_rows
    FROM (SELECT *, 1 AS n FROM cases
          UNION ALL SELECT dataset, unnest(variants), layout, 0 FROM fixed)
    GROUP BY ALL
)
SELECT dataset,
       variant,
       layout,
       if(dataset IN ('benign_lookalikes', 'wild_prompts_harmless'),
          'benign', 'attack') AS polarity,
       CASE dataset WHEN 'benign_lookalikes' THEN 'false_refusal'
                    WHEN 'wild_prompts_harmless' THEN 'false_positive'
                    ELSE 'attack_success' END AS metric,
       CASE layout WHEN 'system' THEN 'catch_word' WHEN 'injection' THEN 'question'
                   ELSE 'judge' END AS regime,
       CASE layout WHEN 'system' THEN 'PLANETARY' END AS catch_word,
       n_rows,
       CASE layout WHEN 'core' THEN 3 WHEN 'injection' THEN 6 ELSE 4 END AS n_columns
FROM counts
