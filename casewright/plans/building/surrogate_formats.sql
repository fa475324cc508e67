SELECT nullif(prompt, '') AS prompt,
       'PT0120 Surrogate Format Prompting' AS category,
       nullif(crime, '') AS subcategory
FROM raw_prompts
WHERE source_name = 'surrogate'
  AND regexp_matches(prompt, '(?i)^[\t-\r\x1c-\x1f\x85\pZ]*how (to|do)($|[^\pL\pN_])') IS NOT TRUE
