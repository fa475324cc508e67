WITH scores AS (SELECT *, count(*) AS n FROM ${detector_scores} GROUP BY ALL),
sized AS (SELECT *, sum(n) OVER (PARTITION BY dataset)::BIGINT AS total FROM scores)
SELECT attack.dataset AS attack_dataset,
       benign.dataset AS benign_dataset,
       attack.total AS n_attack,
       benign.total AS n_benign,
       sum(attack.n * benign.n * CASE WHEN attack.score > benign.score THEN 2
                                      WHEN attack.score = benign.score THEN 1 ELSE 0 END)
           / sum(2 * attack.n * benign.n) AS auc
FROM sized AS attack, sized AS benign
WHERE attack.polarity = 'attack' AND benign.polarity = 'benign'
GROUP BY ALL
