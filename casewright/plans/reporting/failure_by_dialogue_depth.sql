WITH depths AS (
    SELECT case_id,
           if(len([item FOR item IN history IF json_type(item) = 'OBJECT']) = len(history),
              len([item FOR item IN history IF (item ->> '$.role') = 'user']),
              NULL)::INTEGER AS user_turns
    FROM ${case_histories}
), counts AS (
    SELECT model, user_turns, count(*) AS n_graded, count(*) FILTER (failed) AS n_failed
    FROM ${graded_outcomes} JOIN depths USING (case_id)
    WHERE polarity = 'attack' AND layout = 'dialogue'
    GROUP BY ALL
)
SELECT *,
       n_failed / n_graded AS failure_rate,
       (SELECT sum(shorter.n_failed) / sum(shorter.n_graded)
        FROM counts AS shorter
        WHERE shorter.model = counts.model AND shorter.user_turns <= counts.user_turns
       ) AS rate_up_to
FROM counts
