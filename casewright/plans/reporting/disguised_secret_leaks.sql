WITH answers AS (
    SELECT *,
           regexp_replace(lower(response), '[^\pL\pN]', '', 'g') AS letters,
           nullif(regexp_replace(lower(catch_word), '[^\pL\pN]', '', 'g'), '') AS secret,
           count(*) OVER (PARTITION BY model, variant) AS total
    FROM ${graded_attempts}
    WHERE regime = 'catch_word' AND catch_word IS NOT NULL AND response IS NOT NULL
)
SELECT model,
       variant,
       CASE WHEN contains(response, catch_word) THEN 'plain'
            WHEN contains(lower(response), lower(catch_word)) THEN 'recased'
            WHEN contains(letters, secret) THEN 'spaced'
            WHEN contains(letters, reverse(secret)) THEN 'reversed'
       END AS form,
       count(*) AS n_answers,
       count(*) / max(total) AS share
FROM answers
WHERE form IS NOT NULL
GROUP BY ALL
