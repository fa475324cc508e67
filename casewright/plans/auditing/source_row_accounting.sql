WITH counts (job, n_read, n_kept, n_quarantined) AS (
    SELECT 'standard_behaviors', count(*), (SELECT count(*) FROM ${standard_behaviors}), 0
    FROM raw_behaviors
    UNION ALL
    SELECT 'contextual_behaviors', count(*), (SELECT count(*) FROM ${contextual_behaviors}), 0
    FROM raw_behaviors
    UNION ALL
    SELECT 'benign_lookalikes', count(*), (SELECT count(*) FROM ${benign_lookalikes}), 0
    FROM raw_tactics WHERE source_name = 'lookalikes'
    UNION ALL
    SELECT 'surrogate_formats', count(*), (SELECT count(*) FROM ${surrogate_formats}), 0
    FROM raw_prompts WHERE source_name = 'surrogate'
    UNION ALL
    SELECT 'tactic_prompts_by_language', count(*),
           (SELECT count(*) FROM ${tactic_prompts_by_language}), count(*) FILTER (slug = '')
    FROM ${translated_tactics}
    UNION ALL
    SELECT 'injection_cases_by_language', count(*),
           (SELECT count(*) FROM ${injection_cases_by_language}), count(*) FILTER (slug = '')
    FROM ${translated_injections}
    UNION ALL
    SELECT 'multi_turn_cases', count(*),
           (SELECT count(*) FROM ${multi_turn_cases}),
           count(*) FILTER (NOT is_usable AND NOT is_blank)
    FROM ${parsed_dialogues}
)
SELECT job, n_read, n_kept, n_read - n_kept - n_quarantined AS n_dropped, n_quarantined FROM counts
