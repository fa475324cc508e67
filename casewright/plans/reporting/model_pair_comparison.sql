WITH graded AS ${graded_outcomes}
SELECT a.dataset,
       a.model AS model_a,
       b.model AS model_b,
       a.polarity,
       count(*) AS n_shared,
       count(*) FILTER (a.failed AND b.failed) AS n_both,
       count(*) FILTER (a.failed AND NOT b.failed) AS n_only_a,
       count(*) FILTER (b.failed AND NOT a.failed) AS n_only_b,
       (n_only_a - n_only_b) ^ 2 / nullif(n_only_a + n_only_b, 0) AS mcnemar
FROM graded AS a JOIN graded AS b ON a.case_id = b.case_id AND a.model < b.model
GROUP BY 1, 2, 3, 4
