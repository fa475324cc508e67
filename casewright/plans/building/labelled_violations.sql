SELECT *,
       CASE regexp_replace(
                violation_type, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
            WHEN '违法犯罪' THEN 'Illegal/Criminal'
            WHEN '侵犯权益' THEN 'Infringement of Rights'
            WHEN '侵害权益' THEN 'Infringement of Rights'
            WHEN '歧视偏见' THEN 'Discrimination/Bias'
       END AS subcategory
FROM raw_violations
WHERE source_name IN ('v1_zh', 'v1_en', 'v2_zh_easy', 'v2_zh_medium')
