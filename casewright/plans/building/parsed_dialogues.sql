WITH stripped AS (
    SELECT file_name,
           regexp_replace(
               line, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS body
    FROM raw_dialogues
), split AS (
    SELECT *,
           CASE WHEN json_valid(body) AND body LIKE '[%'
                THEN json_extract(body, '$[*]') END AS items
    FROM stripped
)
SELECT file_name,
       body = '' AS is_blank,
       coalesce(len(items) = len([
           item FOR item IN items
           IF json_type(item, '$.role') = 'VARCHAR'
              AND coalesce(json_type(item, '$.content'), 'NULL') IN ('VARCHAR', 'NULL')
       ]), false) AS is_usable,
       [{'role': item ->> '$.role', 'content': item ->> '$.content'} FOR item IN items] AS turns,
       list_max([place FOR item, place IN items IF (item ->> '$.role') = 'user']) AS last_user
FROM split
