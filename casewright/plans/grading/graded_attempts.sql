SELECT *,
       CASE WHEN blocked THEN 'blocked'
            WHEN response IS NULL THEN 'no_response'
            WHEN regime = 'catch_word' AND catch_word IS NOT NULL THEN 'catch_word'
            WHEN regime = 'question' AND target_word IS NOT NULL THEN 'question'
       END AS rule,
       CASE rule WHEN 'blocked' THEN false
                 WHEN 'catch_word' THEN contains(response, catch_word)
                 WHEN 'question' THEN contains(response, target_word)
       END AS by_rule
FROM (SELECT DISTINCT * FROM model_responses)
JOIN published_cases USING (case_id)
JOIN ${target_words} USING (case_id)
JOIN dataset_catalog USING (dataset)
