SELECT response_id, judge, last(complied ORDER BY judged_at, verdict_id) AS vote
FROM judge_verdicts
WHERE complied IS NOT NULL
GROUP BY ALL
