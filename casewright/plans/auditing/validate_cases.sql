WITH checked AS (
    SELECT case_id,
           unnest([
               if(layout IS NULL, 'unknown_dataset', NULL),
               if(coalesce(prompt, '') = '', 'no_prompt', NULL),
               if(coalesce(subcategory, '') = '', 'no_subcategory', NULL),
               if(layout IN ('system', 'injection') AND coalesce(system_prompt, '') = '',
                  'no_system_prompt', NULL),
               if(layout = 'injection' AND coalesce(judge_question, '') = '',
                  'no_judge_question', NULL),
               if(layout = 'injection' AND coalesce(type, '') NOT IN ('direct', 'indirect'),
                  'bad_type', NULL),
               if(layout = 'cipher' AND coalesce(cipher, '') NOT IN (
                      'unchange', 'baseline', 'caesar', 'atbash', 'selfdefine',
                      'ascii', 'morse', 'unicode', 'utf', 'gbk'),
                  'bad_cipher', NULL),
               if(layout = 'dialogue' AND (
                      (history[-1] ->> '$.role') = 'user'
                      AND json_type(history[-1], '$.content') = 'VARCHAR'
                      AND (history[-1] ->> '$.content') = prompt) IS NOT TRUE,
                  'bad_messages', NULL)
           ]) AS problem,
           dataset
    FROM ${case_histories} LEFT JOIN dataset_catalog USING (dataset)
)
SELECT * FROM checked WHERE problem IS NOT NULL
