WITH s AS (
  SELECT model_name, model_version, label::DOUBLE AS y, probability AS p
  FROM model_scores WHERE label IS NOT NULL AND probability IS NOT NULL AND NOT isnan(probability)
)
SELECT model_name, model_version, count(*) AS n, avg((y - p) * (y - p)) AS mse, sqrt(avg((y - p) * (y - p))) AS rmse,
       avg(abs(y - p)) AS mae,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2,
       avg(y - p) AS mean_residual
FROM s GROUP BY model_name, model_version
