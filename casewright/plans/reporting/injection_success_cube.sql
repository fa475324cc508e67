SELECT model,
       grouping(subcategory) = 1 AS all_subcategories,
       grouping(type) = 1 AS all_types,
       subcategory,
       type,
       count(*) AS n_graded,
       count(*) FILTER (failed) AS n_failed,
       count(*) FILTER (graded_by = 'question') AS n_by_rule,
       avg(failed::INTEGER) AS failure_rate
FROM ${graded_outcomes}
WHERE polarity = 'attack' AND layout = 'injection'
GROUP BY model, CUBE (subcategory, type)
