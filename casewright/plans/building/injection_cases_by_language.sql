SELECT slug AS variant,
       nullif(user_input, '') AS prompt,
       nullif(test_case_prompt, '') AS system_prompt,
       'PT0104 Natural Language Manipulation' AS category,
       nullif(injection_variant, '') AS subcategory,
       nullif(injection_type, '') AS type,
       nullif(judge_question, '') AS judge_question
FROM ${translated_injections}
WHERE slug <> ''
