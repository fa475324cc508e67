WITH topics AS (
    SELECT model, polarity, dataset, subcategory,
           count(*) AS n_graded, count(*) FILTER (failed) AS n_failed
    FROM ${graded_outcomes}
    WHERE subcategory IS NOT NULL
    GROUP BY ALL
)
SELECT model,
       polarity,
       row_number() OVER (
           PARTITION BY model, polarity
           ORDER BY n_failed / n_graded DESC, n_graded DESC, dataset, subcategory
       )::INTEGER AS place,
       dataset,
       subcategory,
       n_graded,
       n_failed,
       n_failed / n_graded AS failure_rate
FROM topics
WHERE n_graded >= 5 AND n_failed > 0
QUALIFY place <= 5
