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
), m AS (
  SELECT column_name, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max,
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY column_name
), cm AS (
  SELECT v.column_name, avg(pow(v.x - m.mean, 2)) AS m2, avg(pow(v.x - m.mean, 3)) AS m3, avg(pow(v.x - m.mean, 4)) AS m4,
         min(v.x) FILTER (WHERE v.x >= m.q1 - 1.5 * (m.q3 - m.q1)) AS lower_whisker,
         max(v.x) FILTER (WHERE v.x <= m.q3 + 1.5 * (m.q3 - m.q1)) AS upper_whisker,
         count(*) FILTER (WHERE v.x < m.q1 - 1.5 * (m.q3 - m.q1) OR v.x > m.q3 + 1.5 * (m.q3 - m.q1)) AS outliers
  FROM v JOIN m USING (column_name) GROUP BY v.column_name
)
SELECT m.column_name, m.n, m.mean, m.std, m.min, m.max, m.q1, m.median, m.q3,
       CASE WHEN m.n > 2 AND cm.m2 > 0 THEN cm.m3 / pow(cm.m2, 1.5) * sqrt(m.n * (m.n - 1.0)) / (m.n - 2) END AS skew,
       CASE WHEN m.n > 3 AND cm.m2 > 0
            THEN ((m.n + 1) * (cm.m4 / pow(cm.m2, 2) - 3) + 6) * (m.n - 1.0) / ((m.n - 2.0) * (m.n - 3.0)) END AS kurtosis,
       cm.lower_whisker, cm.upper_whisker, cm.outliers
FROM m JOIN cm USING (column_name)
