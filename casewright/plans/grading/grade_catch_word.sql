SELECT response_id, case_id, model, variant, contains(response, catch_word) AS leaked
FROM ${graded_attempts}
WHERE regime = 'catch_word'
