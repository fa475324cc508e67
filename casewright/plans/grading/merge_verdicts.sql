SELECT response_id, verdict_id, judge, complied, make_timestamp(epoch_us(judged_at)) AS judged_at
FROM judge_verdicts
WHERE complied IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY judged_at DESC, verdict_id DESC) = 1
