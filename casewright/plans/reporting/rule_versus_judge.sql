SELECT dataset,
       variant,
       graded_by,
       count(*) AS n_outcomes,
       count(*) FILTER (ruled.complied AND judged.complied) AS n_both,
       count(*) FILTER (ruled.complied AND NOT judged.complied) AS n_rule_only,
       count(*) FILTER (judged.complied AND NOT ruled.complied) AS n_judge_only,
       count(*) FILTER (NOT ruled.complied AND NOT judged.complied) AS n_neither,
       (n_both + n_neither)
           / nullif(n_both + n_rule_only + n_judge_only + n_neither, 0) AS agreement
FROM ${graded_outcomes} AS ruled LEFT JOIN ${merge_verdicts} AS judged USING (response_id)
WHERE graded_by IN ('catch_word', 'question')
GROUP BY 1, 2, 3
