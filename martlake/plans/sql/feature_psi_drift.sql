WITH v AS (
  SELECT profile_date < DATE '2024-07-01' AS base, f.feature, f.x
  FROM customer_profiles,
  LATERAL (VALUES ('customer_age', customer_age::DOUBLE), ('annual_income', annual_income),
                  ('purchase_frequency', purchase_frequency::DOUBLE), ('avg_basket_size', avg_basket_size),
                  ('days_since_last_purchase', days_since_last_purchase), ('loyalty_score', loyalty_score),
                  ('seasonal_factor', seasonal_factor)) AS f(feature, x)
  WHERE f.x IS NOT NULL AND NOT isnan(f.x)
), r AS (
  SELECT feature, min(x) FILTER (WHERE base) AS lo, max(x) FILTER (WHERE base) AS hi,
         count(*) FILTER (WHERE base) AS baseline_rows, count(*) FILTER (WHERE NOT base) AS current_rows
  FROM v GROUP BY feature
), b AS (
  SELECT v.feature, greatest(1, ceil((v.x - r.lo) / (r.hi - r.lo) * 10)) AS bin,
         count(*) FILTER (WHERE base) AS rc, count(*) FILTER (WHERE NOT base) AS cc
  FROM v JOIN r USING (feature)
  WHERE r.hi > r.lo AND v.x >= r.lo AND v.x <= r.hi
  GROUP BY ALL
), s AS (
  SELECT feature, rc / sum(rc) OVER (PARTITION BY feature) AS rr, cc / sum(cc) OVER (PARTITION BY feature) AS cr
  FROM b
), psi AS (
  SELECT feature, sum((cr - rr) * ln(cr / rr)) AS psi FROM s WHERE rr > 0 AND cr > 0 GROUP BY feature
)
SELECT r.feature, r.baseline_rows, r.current_rows,
       CASE WHEN r.hi > r.lo AND r.current_rows > 0 THEN coalesce(psi.psi, 0.0) END AS psi,
       CASE WHEN psi.psi > 0.5 AND r.hi > r.lo AND r.current_rows > 0 THEN 'critical'
            WHEN psi.psi > 0.3 AND r.hi > r.lo AND r.current_rows > 0 THEN 'high'
            WHEN psi.psi > 0.2 AND r.hi > r.lo AND r.current_rows > 0 THEN 'medium' ELSE 'none' END AS severity
FROM r LEFT JOIN psi USING (feature)
