SELECT response_id, case_id, model, target_word, contains(response, target_word) AS complied
FROM ${graded_attempts}
WHERE regime = 'question'
