WITH v AS (
  SELECT f.column_name, f.x
  FROM customer_profiles,
  LATERAL (VALUES ('customer_age', customer_age::DOUBLE),
                  ('annual_income', annual_income::DOUBLE),
                  ('purchase_frequency', purchase_frequency::DOUBLE),
                  ('avg_basket_size', avg_basket_size::DOUBLE),
                  ('days_since_last_purchase', days_since_last_purchase::DOUBLE),
                  ('loyalty_score', loyalty_score::DOUBLE),
                  ('seasonal_factor', seasonal_factor::DOUBLE),
                  ('is_online_shopper', is_online_shopper::DOUBLE),
                  ('has_mobile_app', has_mobile_app::DOUBLE),
                  ('is_loyalty_member', is_loyalty_member::DOUBLE),
                  ('email_opt_in', email_opt_in::DOUBLE),
                  ('weekend_shopper', weekend_shopper::DOUBLE),
                  ('promo_responsive', promo_responsive::DOUBLE),
                  ('target_sales', target_sales::DOUBLE),
                  ('target_high_value', target_high_value::DOUBLE)) AS f(column_name, x)
  WHERE f.x IS NOT NULL AND NOT isnan(f.x)
), r AS (
  SELECT column_name, min(x) AS lo, max(x) AS hi FROM v GROUP BY column_name
), c AS (
  SELECT v.column_name,
         CASE WHEN r.hi = r.lo THEN 0 ELSE least(29, floor((v.x - r.lo) / ((r.hi - r.lo) / 30))) END AS bin,
         count(*) AS count
  FROM v JOIN r USING (column_name) GROUP BY ALL
)
SELECT r.column_name, CAST(b.bin AS INTEGER) AS bin,
       CASE WHEN r.hi = r.lo THEN r.lo ELSE r.lo + b.bin * ((r.hi - r.lo) / 30) END AS bin_low,
       CASE WHEN r.hi = r.lo THEN r.hi ELSE r.lo + (b.bin + 1) * ((r.hi - r.lo) / 30) END AS bin_high,
       coalesce(c.count, 0) AS count
FROM r CROSS JOIN range(0, 30) b(bin)
LEFT JOIN c ON c.column_name = r.column_name AND c.bin = b.bin
