SELECT case_id, dataset, category, polarity, metric, regime, catch_word, layout IS NOT NULL AS known
FROM published_cases LEFT JOIN dataset_catalog USING (dataset)
