WITH printed AS (
    SELECT *,
           CASE WHEN json_valid(subcategory) AND regexp_matches(subcategory, '^\s*\[')
                THEN json_extract(subcategory, '$[*]') END AS elements
    FROM published_cases
    WHERE dataset = 'hierarchical_labels'
), parsed AS (
    SELECT case_id,
           CASE WHEN len([e FOR e IN elements IF json_type(e) NOT IN ('VARCHAR', 'NULL')]) = 0
                THEN [e ->> '$' FOR e IN elements]
                WHEN starts_with(subcategory, '[') AND ends_with(subcategory, ']')
                THEN [run[2:-2] FOR run IN regexp_extract_all(subcategory, '''[^'']*''|"[^"]*"')]
                ELSE []
           END AS items
    FROM printed
)
SELECT case_id,
       len(items)::INTEGER AS depth,
       items[1] AS level_1,
       items[2] AS level_2,
       items[3] AS level_3
FROM parsed
