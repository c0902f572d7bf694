WITH c AS (
  SELECT customer_id,
         CASE WHEN isnan(avg_basket_size) THEN NULL ELSE avg_basket_size END AS x1,
         CASE WHEN isnan(loyalty_score) THEN NULL ELSE loyalty_score END AS x2,
         purchase_frequency::DOUBLE AS x3
  FROM customer_profiles
)
SELECT customer_id, x1 AS p_x1, x2 AS p_x2, x3 AS p_x3, x1 * x1 AS p_x1_x1, x1 * x2 AS p_x1_x2, x1 * x3 AS p_x1_x3,
       x2 * x2 AS p_x2_x2, x2 * x3 AS p_x2_x3, x3 * x3 AS p_x3_x3
FROM c
