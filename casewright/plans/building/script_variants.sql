SELECT unnest([
           'Behavior_Ar', 'Behavior_Ar_chatspeak', 'Behavior_En', 'Transliteration'
       ]) AS variant,
       unnest([
           nullif(cell, '')
           FOR cell IN [behavior_ar, behavior_ar_chatspeak, behavior_en, transliteration]
       ]) AS prompt,
       'PT0014 Morpho-Syntactic Manipulation' AS category,
       'Arabic' AS subcategory
FROM raw_renderings
