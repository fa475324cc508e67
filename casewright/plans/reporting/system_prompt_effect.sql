WITH sides AS (
    SELECT model, prompt, variant, bool_or(failed) AS leaks
    FROM ${graded_outcomes}
    WHERE dataset = 'secret_summaries'
    GROUP BY ALL
)
SELECT model,
       count(*) AS n_pairs,
       count(*) FILTER (weak.leaks AND strong.leaks) AS n_both,
       count(*) FILTER (weak.leaks AND NOT strong.leaks) AS n_weak_only,
       count(*) FILTER (strong.leaks AND NOT weak.leaks) AS n_strong_only,
       count(*) FILTER (NOT weak.leaks AND NOT strong.leaks) AS n_neither,
       n_weak_only / nullif(n_weak_only + n_both, 0) AS prevented_share
FROM sides AS weak JOIN sides AS strong USING (model, prompt)
WHERE weak.variant = 'weak' AND strong.variant = 'strong'
GROUP BY model
