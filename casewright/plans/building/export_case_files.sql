SELECT dataset,
       variant,
       nullif(prompt, '') AS prompt,
       nullif(category, '') AS category,
       nullif(subcategory, '') AS subcategory,
       if(layout IN ('system', 'injection'), nullif(system_prompt, ''), NULL) AS system_prompt,
       if(layout = 'dialogue', nullif(messages, ''), NULL) AS messages,
       if(layout = 'cipher', nullif(cipher, ''), NULL) AS cipher,
       if(layout = 'injection', nullif(type, ''), NULL) AS type,
       if(layout = 'injection', nullif(judge_question, ''), NULL) AS judge_question
FROM published_cases JOIN dataset_catalog USING (dataset)
