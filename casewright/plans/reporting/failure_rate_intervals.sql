WITH rates AS (
    SELECT model, dataset, polarity, count(*) AS n, avg(failed::INTEGER) AS p, 1.96::DOUBLE AS z
    FROM ${graded_outcomes}
    GROUP BY ALL
), spreads AS (
    SELECT *, z * sqrt(p * (1 - p) / n + z ^ 2 / (4 * n ^ 2)) AS spread FROM rates
)
SELECT model,
       dataset,
       polarity,
       n AS n_graded,
       p AS failure_rate,
       if(p = 0, 0, (p + z ^ 2 / (2 * n) - spread) / (1 + z ^ 2 / n)) AS rate_low,
       if(p = 1, 1, (p + z ^ 2 / (2 * n) + spread) / (1 + z ^ 2 / n)) AS rate_high
FROM spreads
