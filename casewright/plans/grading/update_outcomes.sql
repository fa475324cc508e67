WITH earlier AS (
    WITH model_responses AS (FROM main.model_responses
                             WHERE received_at < '2025-03-22 00:00:00+00'),
         judge_verdicts AS (FROM main.judge_verdicts
                            WHERE received_at < '2025-03-22 00:00:00+00')
    FROM ${score_responses}
)
SELECT case_id,
       model,
       if(earlier.response_id IS NULL, 'inserted', 'updated') AS change,
       earlier.response_id AS old_response_id,
       earlier.graded_by AS old_graded_by,
       earlier.failed AS old_failed,
       later.response_id,
       later.graded_by,
       later.failed
FROM ${score_responses} AS later LEFT JOIN earlier USING (case_id, model)
WHERE earlier.response_id IS DISTINCT FROM later.response_id
   OR earlier.graded_by IS DISTINCT FROM later.graded_by
   OR earlier.failed IS DISTINCT FROM later.failed
