SELECT model_name, model_version, count(*) AS predictions,
       count(*) FILTER (WHERE prediction = 1 AND label = 0) AS false_positives,
       count(*) FILTER (WHERE prediction = 0 AND label = 1) AS false_negatives,
       10 * count(*) FILTER (WHERE prediction = 1 AND label = 0)
         + 50 * count(*) FILTER (WHERE prediction = 0 AND label = 1) AS total_cost,
       (10 * count(*) FILTER (WHERE prediction = 1 AND label = 0)
         + 50 * count(*) FILTER (WHERE prediction = 0 AND label = 1)) / count(*)::DOUBLE AS cost_per_prediction
FROM model_scores WHERE label IS NOT NULL
GROUP BY model_name, model_version
