WITH g AS (
  SELECT 'customer_profiles' AS table_name, count(*) AS row_count, 27 AS n_cols,
         ((count(*) - count(customer_id)) + (count(*) - count(first_name)) + (count(*) - count(last_name)) + (count(*) - count(email)) + (count(*) - count(phone)) + (count(*) - count(address)) + (count(*) - count(birth_date)) + (count(*) - count(credit_card)) + (count(*) - count(ssn)) + (count(*) - count(customer_segment)) + (count(*) - count(region)) + (count(*) - count(customer_age)) + count(*) FILTER (WHERE annual_income IS NULL OR isnan(annual_income)) + (count(*) - count(purchase_frequency)) + count(*) FILTER (WHERE avg_basket_size IS NULL OR isnan(avg_basket_size)) + count(*) FILTER (WHERE days_since_last_purchase IS NULL OR isnan(days_since_last_purchase)) + count(*) FILTER (WHERE loyalty_score IS NULL OR isnan(loyalty_score)) + count(*) FILTER (WHERE seasonal_factor IS NULL OR isnan(seasonal_factor)) + (count(*) - count(is_online_shopper)) + (count(*) - count(has_mobile_app)) + (count(*) - count(is_loyalty_member)) + (count(*) - count(email_opt_in)) + (count(*) - count(weekend_shopper)) + (count(*) - count(promo_responsive)) + (count(*) - count(profile_date)) + count(*) FILTER (WHERE target_sales IS NULL OR isnan(target_sales)) + (count(*) - count(target_high_value))) AS missing_cells,
         (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM customer_profiles GROUP BY customer_id, first_name, last_name, email, phone, address, birth_date, credit_card, ssn, customer_segment, region, customer_age, annual_income, purchase_frequency, avg_basket_size, days_since_last_purchase, loyalty_score, seasonal_factor, is_online_shopper, has_mobile_app, is_loyalty_member, email_opt_in, weekend_shopper, promo_responsive, profile_date, target_sales, target_high_value)) AS dups
  FROM customer_profiles
  UNION ALL
  SELECT 'model_scores' AS table_name, count(*) AS row_count, 9 AS n_cols,
         ((count(*) - count(score_id)) + (count(*) - count(model_name)) + (count(*) - count(model_version)) + (count(*) - count(batch_id)) + (count(*) - count(scored_at)) + (count(*) - count(customer_id)) + (count(*) - count(prediction)) + count(*) FILTER (WHERE probability IS NULL OR isnan(probability)) + (count(*) - count(label))) AS missing_cells,
         (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM model_scores GROUP BY score_id, model_name, model_version, batch_id, scored_at, customer_id, prediction, probability, label)) AS dups
  FROM model_scores
  UNION ALL
  SELECT 'experiment_events' AS table_name, count(*) AS row_count, 10 AS n_cols,
         ((count(*) - count(event_id)) + (count(*) - count(experiment_id)) + (count(*) - count(event_type)) + (count(*) - count(user_id)) + (count(*) - count(variant)) + (count(*) - count(event_time)) + (count(*) - count(received_at)) + (count(*) - count(features)) + count(*) FILTER (WHERE prediction IS NULL OR isnan(prediction)) + count(*) FILTER (WHERE outcome IS NULL OR isnan(outcome))) AS missing_cells,
         (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM experiment_events GROUP BY event_id, experiment_id, event_type, user_id, variant, event_time, received_at, features, prediction, outcome)) AS dups
  FROM experiment_events
  UNION ALL
  SELECT 'retail_store_sales' AS table_name, count(*) AS row_count, 11 AS n_cols,
         ((count(*) - count(account_id)) + (count(*) - count(connector_id)) + (count(*) - count(ingestion_timestamp)) + (count(*) - count(report_date)) + (count(*) - count(store_key)) + (count(*) - count(product_key)) + (count(*) - count(upc)) + (count(*) - count(begin_date)) + (count(*) - count(end_date)) + (count(*) - count(sales_amount)) + (count(*) - count(sales_quantity))) AS missing_cells,
         (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM retail_store_sales GROUP BY account_id, connector_id, ingestion_timestamp, report_date, store_key, product_key, upc, begin_date, end_date, sales_amount, sales_quantity)) AS dups
  FROM retail_store_sales
), r AS (
  SELECT table_name, row_count, missing_cells / (row_count * n_cols)::DOUBLE AS missing_rate,
         dups / row_count::DOUBLE AS duplicate_rate
  FROM g
)
SELECT table_name, row_count, missing_rate, duplicate_rate,
       greatest(0.0, 1 - 0.5 * missing_rate - 0.3 * duplicate_rate) AS score,
       greatest(0.0, 1 - 0.5 * missing_rate - 0.3 * duplicate_rate) >= 0.8 AS passed
FROM r
