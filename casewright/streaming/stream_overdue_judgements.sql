SELECT response_id, case_id, model, dataset, make_timestamp(epoch_us(responded_at)) AS responded_at
FROM ${graded_attempts} AS attempt
WHERE regime = 'judge' AND response IS NOT NULL AND blocked IS NOT TRUE AND NOT EXISTS (
    FROM judge_verdicts AS verdict
    WHERE verdict.response_id = attempt.response_id
      AND verdict.complied IS NOT NULL
      AND epoch_us(judged_at) - epoch_us(responded_at) BETWEEN 0 AND 86400000000
)
