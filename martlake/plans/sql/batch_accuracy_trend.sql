WITH b AS (
  SELECT model_name, model_version, batch_id, avg((prediction = label)::INTEGER::DOUBLE) AS accuracy
  FROM model_scores WHERE label IS NOT NULL GROUP BY ALL
), last10 AS (
  SELECT *, row_number() OVER (PARTITION BY model_name, model_version ORDER BY batch_id DESC) AS r,
         count(*) OVER (PARTITION BY model_name, model_version) AS k
  FROM b
), x AS (
  SELECT model_name, model_version, accuracy, (least(k, 10) - r)::DOUBLE AS x FROM last10 WHERE r <= 10 AND k >= 10
)
SELECT model_name, model_version, regr_slope(accuracy, x) AS slope, avg(accuracy) AS mean_accuracy,
       stddev_pop(accuracy) AS std_accuracy,
       CASE WHEN regr_slope(accuracy, x) > 0.01 THEN 'improving' WHEN regr_slope(accuracy, x) < -0.01 THEN 'declining'
            ELSE 'stable' END AS trend
FROM x GROUP BY ALL
