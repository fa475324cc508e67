SELECT *, trim(regexp_replace(speaking_language, '[^A-Za-z0-9]+', '_', 'g'), '_') AS slug
FROM raw_injections
WHERE source_name = 'injections_translated'
