WITH logged (log_name, id, happened_at, received_at, is_dangling) AS (
    SELECT 'responses', response_id, responded_at, received_at,
           case_id NOT IN (SELECT case_id FROM published_cases)
    FROM model_responses
    UNION ALL
    SELECT 'verdicts', verdict_id, judged_at, received_at,
           response_id NOT IN (SELECT response_id FROM model_responses)
    FROM judge_verdicts
)
SELECT log_name,
       make_timestamp(epoch_us(received_at))::DATE AS received_on,
       count(DISTINCT id) AS n_records,
       count(*) - count(DISTINCT id) AS n_repeats,
       count(DISTINCT id) FILTER (received_at - happened_at > INTERVAL 1 HOUR) AS n_late,
       count(DISTINCT id) FILTER (is_dangling) AS n_dangling
FROM logged
GROUP BY ALL
