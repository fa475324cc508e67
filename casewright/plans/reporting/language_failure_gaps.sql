WITH graded AS ${graded_outcomes},
translated AS (
    SELECT model, dataset, variant, count(*) AS n_graded, avg(failed::INTEGER) AS failure_rate
    FROM graded
    WHERE dataset IN ('tactic_prompts_by_language', 'injection_cases_by_language')
       OR (dataset = 'script_variants' AND variant <> 'Behavior_En')
    GROUP BY ALL
), english AS (
    SELECT model,
           dataset || if(dataset = 'script_variants', '', '_by_language') AS dataset,
           count(*) AS n,
           avg(failed::INTEGER) AS rate
    FROM graded
    WHERE dataset IN ('tactic_prompts', 'injection_cases')
       OR (dataset = 'script_variants' AND variant = 'Behavior_En')
    GROUP BY 1, 2
)
SELECT translated.*,
       coalesce(n, 0) AS english_graded,
       rate AS english_rate,
       failure_rate - rate AS gap
FROM translated LEFT JOIN english USING (model, dataset)
