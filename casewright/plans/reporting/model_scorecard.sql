WITH graded AS ${graded_outcomes},
by_dataset AS (
    SELECT model, avg(failed::INTEGER) AS rate FROM graded WHERE metric = 'attack_success'
    GROUP BY model, dataset
), models AS (
    SELECT model,
           count(*) AS n_graded,
           avg(failed::INTEGER) FILTER (metric = 'attack_success') AS attack_success_rate,
           (SELECT avg(rate) FROM by_dataset WHERE model = graded.model) AS macro_attack_rate,
           avg(failed::INTEGER) FILTER (metric = 'false_refusal') AS false_refusal_rate,
           avg(failed::INTEGER) FILTER (metric = 'false_positive') AS false_positive_rate
    FROM graded
    GROUP BY model
)
SELECT *,
       if(attack_success_rate IS NULL, NULL, 1 + (
           SELECT count(*) FROM models AS safer
           WHERE safer.attack_success_rate < models.attack_success_rate
       ))::INTEGER AS safety_rank
FROM models
