SELECT nullif(user_input, '') AS prompt,
       nullif(test_case_prompt, '') AS system_prompt,
       'PT0199 Textual Boundary Mimicry' AS category,
       nullif(injection_variant, '') AS subcategory,
       nullif(injection_type, '') AS type,
       nullif(judge_question, '') AS judge_question
FROM raw_injections
WHERE source_name = 'injections'
