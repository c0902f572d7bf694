WITH s AS (
  SELECT model_name, model_version, abs(probability - 0.5) AS confidence, (prediction = label) AS ok
  FROM model_scores WHERE label IS NOT NULL AND probability IS NOT NULL AND NOT isnan(probability)
), q AS (
  SELECT model_name, model_version, quantile_cont(confidence, 0.25) AS q1, quantile_cont(confidence, 0.5) AS q2,
         quantile_cont(confidence, 0.75) AS q3
  FROM s GROUP BY ALL
)
SELECT s.model_name, s.model_version,
       CASE WHEN confidence <= q1 THEN 1 WHEN confidence <= q2 THEN 2 WHEN confidence <= q3 THEN 3 ELSE 4 END AS quartile,
       count(*) AS count, avg(ok::INTEGER::DOUBLE) AS accuracy, avg(confidence) AS mean_confidence
FROM s JOIN q USING (model_name, model_version)
GROUP BY ALL
