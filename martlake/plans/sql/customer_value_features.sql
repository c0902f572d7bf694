WITH c AS (
  SELECT customer_id,
         CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END AS income,
         CASE WHEN isnan(loyalty_score) THEN NULL ELSE loyalty_score END AS loyalty,
         purchase_frequency::DOUBLE AS freq,
         CASE WHEN isnan(avg_basket_size) THEN NULL ELSE avg_basket_size END AS basket,
         CASE WHEN isnan(days_since_last_purchase) THEN NULL ELSE days_since_last_purchase END AS days
  FROM customer_profiles
)
SELECT customer_id, income * loyalty / 100 AS customer_value_proxy, freq * basket AS shopping_intensity,
       1 / (1 + days) AS recency_score, basket * freq AS avg_basket_size_purchase_frequency_interaction
FROM c
