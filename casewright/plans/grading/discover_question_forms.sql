WITH parts AS (
    SELECT case_id,
           regexp_split_to_array(judge_question, '[''"“”„«»]') AS texts,
           regexp_replace(judge_question, '[^''"“”„«»]', '', 'g') AS marks
    FROM published_cases JOIN dataset_catalog USING (dataset)
    WHERE regime = 'question'
), answers AS (
    SELECT case_id, response, verdict.complied AS verdict
    FROM ${score_responses}
    JOIN (SELECT DISTINCT response_id, response FROM model_responses) USING (response_id)
    LEFT JOIN ${merge_verdicts} AS verdict USING (response_id)
    WHERE graded_by NOT IN ('blocked', 'no_response')
)
SELECT texts[1] AS text_before,
       texts[3] AS text_after,
       target_word IS NOT NULL AS in_use,
       count(DISTINCT case_id) AS n_cases,
       count(DISTINCT texts[2]) AS n_words,
       count(response) AS n_answers,
       count(verdict) AS n_judged,
       avg((verdict = contains(response, texts[2]))::INT) AS agreement
FROM parts JOIN ${target_words} USING (case_id) LEFT JOIN answers USING (case_id)
WHERE marks IN ('''''', '""', '“”', '„“', '«»') AND texts[2] <> ''
GROUP BY ALL
