WITH rows AS (
  SELECT row_number() OVER () AS rid, * FROM customer_profiles
), long AS (
  SELECT rid, f.col, f.x FROM rows, LATERAL (VALUES ('customer_age', CASE WHEN isnan(customer_age::DOUBLE) THEN NULL ELSE customer_age::DOUBLE END),
                  ('annual_income', CASE WHEN isnan(annual_income::DOUBLE) THEN NULL ELSE annual_income::DOUBLE END),
                  ('purchase_frequency', CASE WHEN isnan(purchase_frequency::DOUBLE) THEN NULL ELSE purchase_frequency::DOUBLE END),
                  ('avg_basket_size', CASE WHEN isnan(avg_basket_size::DOUBLE) THEN NULL ELSE avg_basket_size::DOUBLE END),
                  ('days_since_last_purchase', CASE WHEN isnan(days_since_last_purchase::DOUBLE) THEN NULL ELSE days_since_last_purchase::DOUBLE END),
                  ('loyalty_score', CASE WHEN isnan(loyalty_score::DOUBLE) THEN NULL ELSE loyalty_score::DOUBLE END),
                  ('seasonal_factor', CASE WHEN isnan(seasonal_factor::DOUBLE) THEN NULL ELSE seasonal_factor::DOUBLE END),
                  ('is_online_shopper', CASE WHEN isnan(is_online_shopper::DOUBLE) THEN NULL ELSE is_online_shopper::DOUBLE END),
                  ('has_mobile_app', CASE WHEN isnan(has_mobile_app::DOUBLE) THEN NULL ELSE has_mobile_app::DOUBLE END),
                  ('is_loyalty_member', CASE WHEN isnan(is_loyalty_member::DOUBLE) THEN NULL ELSE is_loyalty_member::DOUBLE END),
                  ('email_opt_in', CASE WHEN isnan(email_opt_in::DOUBLE) THEN NULL ELSE email_opt_in::DOUBLE END),
                  ('weekend_shopper', CASE WHEN isnan(weekend_shopper::DOUBLE) THEN NULL ELSE weekend_shopper::DOUBLE END),
                  ('promo_responsive', CASE WHEN isnan(promo_responsive::DOUBLE) THEN NULL ELSE promo_responsive::DOUBLE END),
                  ('target_sales', CASE WHEN isnan(target_sales::DOUBLE) THEN NULL ELSE target_sales::DOUBLE END),
                  ('target_high_value', CASE WHEN isnan(target_high_value::DOUBLE) THEN NULL ELSE target_high_value::DOUBLE END)) AS f(col, x)
), pairs AS (
  SELECT a.rid, a.col AS column_a, b.col AS column_b, a.x, b.x AS y
  FROM long a JOIN long b ON a.rid = b.rid AND a.col <= b.col
  WHERE a.x IS NOT NULL AND b.x IS NOT NULL
), ranked AS (
  SELECT column_a, column_b, x, y,
         rank() OVER (PARTITION BY column_a, column_b ORDER BY x)
           + (count(*) OVER (PARTITION BY column_a, column_b, x) - 1) / 2.0 AS rx,
         rank() OVER (PARTITION BY column_a, column_b ORDER BY y)
           + (count(*) OVER (PARTITION BY column_a, column_b, y) - 1) / 2.0 AS ry
  FROM pairs
), agg AS (
  SELECT column_a, column_b, count(*) AS n, corr(x, y) AS pearson, corr(rx, ry) AS spearman FROM ranked GROUP BY ALL
), longm AS (
  SELECT 'pearson' AS method, column_a, column_b, n, CASE WHEN n >= 2 AND NOT isnan(pearson) THEN pearson END AS correlation FROM agg
  UNION ALL
  SELECT 'spearman', column_a, column_b, n, CASE WHEN n >= 2 AND NOT isnan(spearman) THEN spearman END FROM agg
)
SELECT method, column_a, column_b, n, correlation FROM longm
UNION ALL
SELECT method, column_b, column_a, n, correlation FROM longm WHERE column_a <> column_b
