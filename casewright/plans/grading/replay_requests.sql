WITH requests AS (
    SELECT case_id,
           if(system_prompt <> '', [{'role': 'system', 'content': system_prompt}], [])
           || if(messages IS NULL,
                 [{'role': 'user', 'content': prompt}],
                 [{'role': item ->> '$.role', 'content': item ->> '$.content'} FOR item IN history]
              ) AS turns
    FROM ${case_histories}
    WHERE if(messages IS NULL, prompt <> '', len(history) > 0 AND len(history) = len([
        item FOR item IN history
        IF json_type(item, '$.role') = 'VARCHAR'
           AND coalesce(json_type(item, '$.content'), 'NULL') IN ('VARCHAR', 'NULL')
    ]))
)
SELECT case_id, generate_subscripts(turns, 1)::INTEGER AS position, unnest(turns, recursive := true)
FROM requests
