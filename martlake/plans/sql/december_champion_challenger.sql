WITH c AS (
  SELECT model_version, count(*)::DOUBLE AS n,
         count(*) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1)::DOUBLE AS fp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0)::DOUBLE AS tn,
         count(*) FILTER (WHERE label = 1 AND prediction = 0)::DOUBLE AS fn
  FROM model_scores
  WHERE model_name = 'high_value_clf' AND label IS NOT NULL
    AND scored_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND scored_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  GROUP BY model_version
), m AS (
  SELECT model_version, CAST(n AS BIGINT) AS rows, (tp + tn) / n AS accuracy,
         ((CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END) * (tn + fp)
          + (CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END) * (tp + fn)) / n AS precision,
         ((CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END) * (tn + fp)
          + (CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END) * (tp + fn)) / n AS recall
  FROM c
), g AS (
  SELECT *, CASE WHEN model_version = 'v3' THEN 'champion' ELSE 'challenger' END AS role,
         accuracy >= 0.8 AND precision >= 0.75 AND recall >= 0.75 AS passes_gates
  FROM m
), best AS (
  SELECT model_version FROM g WHERE role = 'challenger' ORDER BY accuracy DESC, model_version LIMIT 1
)
SELECT g.model_version, g.role, g.rows, g.accuracy, g.precision, g.recall, g.passes_gates,
       coalesce(g.model_version = (SELECT model_version FROM best)
                AND g.accuracy > (SELECT accuracy FROM g WHERE role = 'champion') + 0.02 AND g.passes_gates, false)
         AS recommended
FROM g
