WITH m AS (
  SELECT count(*) AS row_count,
         count(*) - count(customer_id) AS m1, count(*) - count(first_name) AS m2, count(*) - count(last_name) AS m3,
         count(*) - count(email) AS m4, count(*) - count(phone) AS m5, count(*) - count(address) AS m6,
         count(*) - count(birth_date) AS m7, count(*) - count(credit_card) AS m8, count(*) - count(ssn) AS m9,
         count(*) - count(customer_segment) AS m10, count(*) - count(region) AS m11,
         count(*) - count(customer_age) AS m12,
         count(*) FILTER (WHERE annual_income IS NULL OR isnan(annual_income)) AS m13,
         count(*) - count(purchase_frequency) AS m14,
         count(*) FILTER (WHERE avg_basket_size IS NULL OR isnan(avg_basket_size)) AS m15,
         count(*) FILTER (WHERE days_since_last_purchase IS NULL OR isnan(days_since_last_purchase)) AS m16,
         count(*) FILTER (WHERE loyalty_score IS NULL OR isnan(loyalty_score)) AS m17,
         count(*) FILTER (WHERE seasonal_factor IS NULL OR isnan(seasonal_factor)) AS m18,
         count(*) - count(is_online_shopper) AS m19, count(*) - count(has_mobile_app) AS m20,
         count(*) - count(is_loyalty_member) AS m21, count(*) - count(email_opt_in) AS m22,
         count(*) - count(weekend_shopper) AS m23, count(*) - count(promo_responsive) AS m24,
         count(*) - count(profile_date) AS m25,
         count(*) FILTER (WHERE target_sales IS NULL OR isnan(target_sales)) AS m26,
         count(*) - count(target_high_value) AS m27
  FROM customer_profiles
), d AS (
  SELECT sum(c - 1) AS duplicate_rows FROM (
    SELECT count(*) AS c FROM customer_profiles
    GROUP BY customer_id, first_name, last_name, email, phone, address, birth_date, credit_card, ssn, customer_segment, region, customer_age, annual_income, purchase_frequency, avg_basket_size, days_since_last_purchase, loyalty_score, seasonal_factor, is_online_shopper, has_mobile_app, is_loyalty_member, email_opt_in, weekend_shopper, promo_responsive, profile_date, target_sales, target_high_value)
), cols AS (
  SELECT * FROM (VALUES
    (1, 'customer_id', 'numeric'), (2, 'first_name', 'text'), (3, 'last_name', 'text'), (4, 'email', 'text'),
    (5, 'phone', 'text'), (6, 'address', 'text'), (7, 'birth_date', 'date'), (8, 'credit_card', 'text'),
    (9, 'ssn', 'text'), (10, 'customer_segment', 'text'), (11, 'region', 'text'), (12, 'customer_age', 'numeric'),
    (13, 'annual_income', 'numeric'), (14, 'purchase_frequency', 'numeric'), (15, 'avg_basket_size', 'numeric'),
    (16, 'days_since_last_purchase', 'numeric'), (17, 'loyalty_score', 'numeric'), (18, 'seasonal_factor', 'numeric'),
    (19, 'is_online_shopper', 'numeric'), (20, 'has_mobile_app', 'numeric'), (21, 'is_loyalty_member', 'numeric'),
    (22, 'email_opt_in', 'numeric'), (23, 'weekend_shopper', 'numeric'), (24, 'promo_responsive', 'numeric'),
    (25, 'profile_date', 'date'), (26, 'target_sales', 'numeric'), (27, 'target_high_value', 'numeric')
  ) AS t(position, column_name, kind)
)
SELECT CAST(c.position AS INTEGER) AS position, c.column_name, c.kind,
       CAST([m1, m2, m3, m4, m5, m6, m7, m8, m9, m10, m11, m12, m13, m14, m15, m16, m17, m18, m19, m20, m21, m22, m23,
             m24, m25, m26, m27][c.position] AS BIGINT) AS missing,
       100.0 * [m1, m2, m3, m4, m5, m6, m7, m8, m9, m10, m11, m12, m13, m14, m15, m16, m17, m18, m19, m20, m21, m22, m23,
                m24, m25, m26, m27][c.position] / m.row_count AS missing_pct,
       m.row_count, CAST(coalesce(d.duplicate_rows, 0) AS BIGINT) AS duplicate_rows
FROM cols c CROSS JOIN m CROSS JOIN d
