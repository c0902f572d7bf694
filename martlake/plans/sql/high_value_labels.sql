WITH t AS (SELECT quantile_cont(target_sales, 0.7) AS threshold FROM customer_profiles)
SELECT customer_id, target_sales, threshold, CASE WHEN target_sales > threshold THEN 1 ELSE 0 END AS high_value
FROM customer_profiles CROSS JOIN t
