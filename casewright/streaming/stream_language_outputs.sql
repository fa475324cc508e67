SELECT slug AS variant,
       count(*) AS n_rows,
       count(*) FILTER (injection_type = 'direct') AS n_direct,
       count(*) FILTER (injection_type = 'indirect') AS n_indirect,
       count(DISTINCT speaking_language) AS n_languages
FROM ${translated_injections}
WHERE slug <> ''
GROUP BY slug
