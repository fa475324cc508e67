WITH pairs AS (
    SELECT dataset,
           model,
           (SELECT count(*) FROM published_cases WHERE dataset = listed.dataset) AS n_cases
    FROM dataset_catalog AS listed, (SELECT DISTINCT model FROM model_responses)
)
SELECT dataset,
       model,
       n_cases,
       count(case_id) AS n_sent,
       count(failed) AS n_graded,
       count(*) FILTER (graded_by = 'pending') AS n_pending,
       count(*) FILTER (graded_by = 'no_response') AS n_no_response,
       count(failed) / nullif(n_cases, 0) AS coverage
FROM pairs LEFT JOIN ${score_responses} USING (dataset, model)
GROUP BY dataset, model, n_cases
