WITH v AS (
  SELECT profile_date < DATE '2024-07-01' AS base, f.feature, f.x
  FROM customer_profiles,
  LATERAL (VALUES ('customer_age', customer_age::DOUBLE), ('annual_income', annual_income),
                  ('purchase_frequency', purchase_frequency::DOUBLE), ('avg_basket_size', avg_basket_size),
                  ('days_since_last_purchase', days_since_last_purchase), ('loyalty_score', loyalty_score),
                  ('seasonal_factor', seasonal_factor)) AS f(feature, x)
  WHERE f.x IS NOT NULL AND NOT isnan(f.x)
), c AS (
  SELECT feature, x, count(*) FILTER (WHERE base) AS a, count(*) FILTER (WHERE NOT base) AS b FROM v GROUP BY ALL
), cum AS (
  SELECT feature, sum(a) OVER w / sum(a) OVER (PARTITION BY feature) AS fa,
         sum(b) OVER w / sum(b) OVER (PARTITION BY feature) AS fb,
         sum(a) OVER (PARTITION BY feature) AS n, sum(b) OVER (PARTITION BY feature) AS m
  FROM c WINDOW w AS (PARTITION BY feature ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), d AS (
  SELECT feature, max(abs(fa - fb)) AS d, max(n) AS n, max(m) AS m FROM cum GROUP BY feature
), p AS (
  SELECT feature, d, n, m,
         CASE WHEN d = 0 THEN 1.0
              ELSE least(1.0, greatest(0.0, 2 * (SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END
                                                          * exp(-2.0 * k * k * (n * m / (n + m)) * d * d))
                                                 FROM range(1, 101) t(k)))) END AS p_value
  FROM d
)
SELECT feature, CAST(n AS BIGINT) AS n_baseline, CAST(m AS BIGINT) AS n_current,
       CASE WHEN n > 0 AND m > 0 THEN d END AS statistic, CASE WHEN n > 0 AND m > 0 THEN p_value END AS p_value,
       coalesce(n > 0 AND m > 0 AND p_value < 0.05, false) AS drift
FROM p
