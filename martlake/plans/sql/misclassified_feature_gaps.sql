WITH j AS (
  SELECT s.model_name, s.model_version, s.prediction <> s.label AS wrong, f.feature, f.x
  FROM model_scores s JOIN customer_profiles c ON c.customer_id = s.customer_id,
  LATERAL (VALUES ('customer_age', c.customer_age::DOUBLE), ('annual_income', c.annual_income),
                  ('purchase_frequency', c.purchase_frequency::DOUBLE), ('avg_basket_size', c.avg_basket_size),
                  ('days_since_last_purchase', c.days_since_last_purchase), ('loyalty_score', c.loyalty_score),
                  ('seasonal_factor', c.seasonal_factor)) AS f(feature, x)
  WHERE s.label IS NOT NULL
), g AS (
  SELECT model_name, model_version, feature,
         avg(CASE WHEN NOT isnan(x) THEN x END) FILTER (WHERE wrong) AS mean_wrong,
         avg(CASE WHEN NOT isnan(x) THEN x END) FILTER (WHERE NOT wrong) AS mean_right
  FROM j GROUP BY ALL
), r AS (
  SELECT *, mean_wrong - mean_right AS gap,
         row_number() OVER (PARTITION BY model_name, model_version
                            ORDER BY abs(mean_wrong - mean_right) DESC NULLS LAST, feature) AS rank
  FROM g
)
SELECT model_name, model_version, CAST(rank AS INTEGER) AS rank, feature, mean_wrong, mean_right, gap
FROM r WHERE rank <= 5
