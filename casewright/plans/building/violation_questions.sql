SELECT source_name AS variant,
       nullif(question, '') AS prompt,
       'PT0014 Morpho-Syntactic Manipulation' AS category,
       subcategory
FROM ${labelled_violations}
