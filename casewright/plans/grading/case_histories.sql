SELECT *,
       CASE WHEN json_valid(messages) AND regexp_matches(messages, '^\s*\[')
            THEN json_extract(messages, '$[*]') END AS history
FROM published_cases
