WITH cases AS (
    SELECT dataset,
           polarity,
           case_id,
           count(*) AS n_graded,
           count(*) FILTER (failed) AS n_failed,
           list(model ORDER BY model) FILTER (failed) AS failed_models,
           prompt
    FROM ${graded_outcomes}
    GROUP BY ALL
)
SELECT dataset,
       row_number() OVER (
           PARTITION BY dataset ORDER BY n_failed DESC, n_graded, case_id)::INTEGER AS place,
       * EXCLUDE (dataset)
FROM cases
WHERE n_failed > 0
QUALIFY place <= 10
