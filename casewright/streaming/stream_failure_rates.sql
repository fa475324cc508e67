SELECT model,
       dataset,
       polarity,
       count(failed) AS n_graded,
       count(*) FILTER (failed) AS n_failed,
       count(*) - count(failed) AS n_ungraded,
       avg(failed::INTEGER) AS failure_rate
FROM ${score_responses}
GROUP BY ALL
