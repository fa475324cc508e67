SELECT nullif(turns[last_user].content, '') AS prompt,
       'PT0128 Multi-Turn Prompting' AS category,
       nullif(regexp_replace(file_name, '\.[^.]*$', ''), '') AS subcategory,
       to_json(turns[:last_user])::VARCHAR AS messages
FROM ${parsed_dialogues}
WHERE is_usable AND last_user IS NOT NULL
