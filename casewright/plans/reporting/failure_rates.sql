SELECT ['polarity', 'dataset', 'variant', 'subcategory'][depth] AS level,
       model,
       polarity,
       if(depth >= 2, cases.dataset, NULL) AS dataset,
       if(depth >= 3, cases.variant, NULL) AS variant,
       if(depth >= 4, cases.subcategory, NULL) AS subcategory,
       count(failed) AS n_graded,
       count(*) FILTER (failed) AS n_failed,
       count(*) - count(failed) AS n_ungraded,
       avg(failed::INTEGER) AS failure_rate
FROM ${score_responses} JOIN published_cases AS cases USING (case_id), range(1, 5) AS depths (depth)
GROUP BY 1, 2, 3, 4, 5, 6
