WITH c AS (
  SELECT model_name, model_version, count(*)::DOUBLE AS n,
         count(*) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1)::DOUBLE AS fp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0)::DOUBLE AS tn,
         count(*) FILTER (WHERE label = 1 AND prediction = 0)::DOUBLE AS fn
  FROM model_scores WHERE label IS NOT NULL GROUP BY model_name, model_version
), k AS (
  SELECT model_name, model_version, n, (tp + tn) / n AS accuracy,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
         tn + fp AS s0, tp + fn AS s1
  FROM c
), f AS (
  SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
            CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1 FROM k
)
SELECT model_name, model_version, '0' AS class_label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support, accuracy FROM f
UNION ALL
SELECT model_name, model_version, '1', p1, r1, f1, CAST(s1 AS BIGINT), accuracy FROM f
UNION ALL
SELECT model_name, model_version, 'weighted', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n,
       CAST(n AS BIGINT), accuracy FROM f
