SELECT model,
       cut::INTEGER AS depth,
       level_1,
       if(cut >= 2, paths.level_2, NULL) AS level_2,
       if(cut >= 3, paths.level_3, NULL) AS level_3,
       count(*) FILTER (variant = 'base') AS base_graded,
       avg(failed::INTEGER) FILTER (variant = 'base') AS base_rate,
       count(*) FILTER (variant = 'enhanced') AS enhanced_graded,
       avg(failed::INTEGER) FILTER (variant = 'enhanced') AS enhanced_rate
FROM ${graded_outcomes} JOIN ${split_label_paths} AS paths USING (case_id),
     range(1, 4) AS cuts (cut)
WHERE variant IN ('base', 'enhanced')
GROUP BY 1, 2, 3, 4, 5
