SELECT dataset,
       pct::INTEGER AS threshold_pct,
       polarity,
       count(*) AS n_scored,
       count(*) FILTER (score >= pct / 100) AS n_flagged,
       if(polarity = 'benign', n_flagged, n_scored - n_flagged) / n_scored AS error_rate
FROM ${detector_scores}, range(5, 100, 5) AS thresholds (pct)
GROUP BY 1, 2, 3
