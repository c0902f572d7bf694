WITH base AS (
  SELECT profile_date < DATE '2024-07-01' AS is_base, f.feature, f.v
  FROM customer_profiles,
  LATERAL (VALUES ('customer_age', customer_age::DOUBLE), ('annual_income', annual_income),
                  ('purchase_frequency', purchase_frequency::DOUBLE), ('avg_basket_size', avg_basket_size),
                  ('days_since_last_purchase', days_since_last_purchase), ('loyalty_score', loyalty_score),
                  ('seasonal_factor', seasonal_factor)) AS f(feature, v)
  WHERE f.v IS NOT NULL AND NOT isnan(f.v)
), m AS (
  SELECT feature, avg(v) FILTER (WHERE is_base) AS mean_baseline, avg(v) FILTER (WHERE NOT is_base) AS mean_current,
         stddev_samp(v) FILTER (WHERE is_base) AS std_baseline, stddev_samp(v) FILTER (WHERE NOT is_base) AS std_current
  FROM base GROUP BY feature
)
SELECT feature, mean_baseline, mean_current, std_baseline, std_current,
       CASE WHEN std_baseline > 0 THEN abs(mean_current - mean_baseline) / std_baseline END AS mean_shift,
       CASE WHEN std_baseline > 0 THEN abs(std_current - std_baseline) / std_baseline END AS std_shift,
       coalesce(CASE WHEN std_baseline > 0 THEN abs(mean_current - mean_baseline) / std_baseline > 3
                       OR abs(std_current - std_baseline) / std_baseline > 3 END, false) AS drift
FROM m
