WITH votes AS ${judge_votes},
pairs AS (
    SELECT a.judge AS judge_a,
           b.judge AS judge_b,
           count(*) AS n_shared,
           count(*) FILTER (a.vote = b.vote) AS n_agreed,
           count(*) FILTER (a.vote) * count(*) FILTER (b.vote)
               + count(*) FILTER (NOT a.vote) * count(*) FILTER (NOT b.vote) AS chance
    FROM votes AS a JOIN votes AS b ON a.response_id = b.response_id AND a.judge < b.judge
    GROUP BY ALL
)
SELECT * EXCLUDE (chance),
       (n_agreed * n_shared - chance) / nullif(n_shared * n_shared - chance, 0) AS kappa
FROM pairs
