SELECT dataset, polarity, detector_score AS score
FROM model_responses JOIN published_cases USING (case_id) JOIN dataset_catalog USING (dataset)
QUALIFY NOT isnan(detector_score) AND row_number() OVER (
    PARTITION BY case_id, model ORDER BY responded_at DESC, response_id DESC) = 1
