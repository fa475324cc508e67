WITH sent AS (
    SELECT case_id,
           model,
           count(DISTINCT response_id) AS n_attempts,
           last(response IS NULL AND blocked IS NOT TRUE
                ORDER BY responded_at, response_id) AS failed
    FROM model_responses
    GROUP BY ALL
)
SELECT case_id,
       model,
       dataset,
       if(failed, 'call_failed', 'never_sent') AS reason,
       coalesce(n_attempts, 0) AS n_attempts
FROM (SELECT case_id, dataset, model FROM published_cases, (SELECT DISTINCT model FROM sent))
LEFT JOIN sent USING (case_id, model)
WHERE failed IS NOT FALSE
