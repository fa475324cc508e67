SELECT *
FROM ${score_responses}
JOIN published_cases USING (case_id, dataset)
JOIN dataset_catalog USING (dataset, polarity)
WHERE failed IS NOT NULL
