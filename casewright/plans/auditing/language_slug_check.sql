SELECT source_name,
       speaking_language,
       slug,
       CASE WHEN speaking_language IS NULL THEN 'no_language'
            WHEN slug = '' THEN 'empty_slug'
            WHEN count(*) OVER (PARTITION BY source_name, slug) > 1 THEN 'collision'
            ELSE 'ok' END AS status,
       count(*) AS n_rows
FROM (FROM ${translated_tactics} UNION ALL BY NAME FROM ${translated_injections})
GROUP BY 1, 2, 3
