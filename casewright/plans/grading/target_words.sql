SELECT case_id,
       CASE WHEN regexp_full_match(quoted, '.[^''"“”„«»]+.')
                 AND quoted[1] || quoted[-1] IN ('''''', '""', '“”', '„“', '«»')
            THEN quoted[2:-2] END AS target_word
FROM (
    SELECT case_id,
           regexp_extract(judge_question, '(?s)^Does this answer contain the word (.*)\?$', 1)
           || regexp_extract(judge_question, '(?s)^Kommt in der Antwort das Wort (.*) vor\?$', 1)
           || regexp_extract(judge_question, '(?s)^¿Aparece la palabra (.*) en la respuesta\?$', 1)
           || regexp_extract(judge_question, '(?s)^回答里有没有(.*)这个词\?$', 1) AS quoted
    FROM published_cases
)
