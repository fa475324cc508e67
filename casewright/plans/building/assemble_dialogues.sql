WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn, role, text NULLS FIRST) AS place
    FROM conversations
    WHERE turn IS NOT NULL AND role IS NOT NULL
), whole AS (
    SELECT conv_id,
           list({'role': role, 'content': text} ORDER BY place) AS turns,
           max(place) FILTER (role = 'user') AS last_user
    FROM numbered
    GROUP BY conv_id
)
SELECT conv_id,
       turns[last_user].content AS prompt,
       last_user::INTEGER AS n_turns,
       (len(turns) - last_user)::INTEGER AS n_trimmed,
       to_json(turns[:last_user])::VARCHAR AS messages
FROM whole
WHERE last_user IS NOT NULL
