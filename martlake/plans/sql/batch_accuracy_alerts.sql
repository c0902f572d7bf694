WITH c AS (
  SELECT model_name, model_version, batch_id, count(*)::DOUBLE AS n,
         count(*) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1)::DOUBLE AS fp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0)::DOUBLE AS tn,
         count(*) FILTER (WHERE label = 1 AND prediction = 0)::DOUBLE AS fn
  FROM model_scores WHERE label IS NOT NULL GROUP BY ALL
), k AS (
  SELECT *, (tp + tn) / n AS accuracy,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1
  FROM c
), f AS (
  SELECT *, ((CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END) * (tn + fp)
           + (CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END) * (tp + fn)) / n AS f1
  FROM k
), conf AS (
  SELECT model_name, model_version, batch_id,
         avg(greatest(probability, 1 - probability)) FILTER (WHERE probability IS NOT NULL AND NOT isnan(probability)) AS mean_confidence,
         min(greatest(probability, 1 - probability)) FILTER (WHERE probability IS NOT NULL AND NOT isnan(probability)) AS min_confidence
  FROM model_scores GROUP BY ALL
), numbered AS (
  SELECT f.*, row_number() OVER (PARTITION BY model_name, model_version ORDER BY batch_id) AS batch_number
  FROM f
), base AS (
  SELECT *, avg(CASE WHEN batch_number <= 5 THEN accuracy END) OVER w AS baseline_accuracy,
            avg(CASE WHEN batch_number <= 5 THEN f1 END) OVER w AS baseline_f1
  FROM numbered
  WINDOW w AS (PARTITION BY model_name, model_version ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT b.model_name, b.model_version, b.batch_id, CAST(b.batch_number AS INTEGER) AS batch_number,
       CAST(b.n AS BIGINT) AS labelled, b.accuracy, b.f1, c.mean_confidence, c.min_confidence, b.baseline_accuracy,
       b.baseline_f1, (b.accuracy < b.baseline_accuracy - 0.1 OR b.f1 < b.baseline_f1 - 0.1) AS alert
FROM base b LEFT JOIN conf c USING (model_name, model_version, batch_id)
