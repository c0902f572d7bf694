WITH f AS (
  SELECT 'retail_store_sales' AS table_name, count(*) AS row_count,
         avg(CASE WHEN length(trim(account_id)) > 0 AND length(trim(connector_id)) > 0 AND length(trim(store_key)) > 0
                   AND length(trim(product_key)) > 0 AND end_date IS NOT NULL THEN 1.0 ELSE 0.0 END) AS completion_rate,
         max(ingestion_timestamp) FILTER (WHERE CAST(ingestion_timestamp AS DATE) <= DATE '2025-01-01') AS last_load
  FROM retail_store_sales
  UNION ALL
  SELECT 'grocery_location_sales', count(*),
         avg(CASE WHEN length(trim(account_id)) > 0 AND length(trim(connector_id)) > 0 AND length(trim(location_key)) > 0
                   AND length(trim(item_key)) > 0 AND end_date IS NOT NULL THEN 1.0 ELSE 0.0 END),
         max(ingestion_timestamp) FILTER (WHERE CAST(ingestion_timestamp AS DATE) <= DATE '2025-01-01')
  FROM grocery_location_sales
  UNION ALL
  SELECT 'retail_store_inventory', count(*),
         avg(CASE WHEN length(trim(account_id)) > 0 AND length(trim(connector_id)) > 0 AND length(trim(store_key)) > 0
                   AND length(trim(product_key)) > 0 AND report_date IS NOT NULL THEN 1.0 ELSE 0.0 END),
         max(ingestion_timestamp) FILTER (WHERE CAST(ingestion_timestamp AS DATE) <= DATE '2025-01-01')
  FROM retail_store_inventory
  UNION ALL
  SELECT 'grocery_location_inventory', count(*),
         avg(CASE WHEN length(trim(account_id)) > 0 AND length(trim(connector_id)) > 0 AND length(trim(location_key)) > 0
                   AND length(trim(item_key)) > 0 AND report_date IS NOT NULL THEN 1.0 ELSE 0.0 END),
         max(ingestion_timestamp) FILTER (WHERE CAST(ingestion_timestamp AS DATE) <= DATE '2025-01-01')
  FROM grocery_location_inventory
  UNION ALL
  SELECT 'retail_product_master', count(*),
         avg(CASE WHEN length(trim(account_id)) > 0 AND length(trim(connector_id)) > 0 AND length(trim(product_key)) > 0
                   AND report_date IS NOT NULL THEN 1.0 ELSE 0.0 END),
         max(ingestion_timestamp) FILTER (WHERE CAST(ingestion_timestamp AS DATE) <= DATE '2025-01-01')
  FROM retail_product_master
  UNION ALL
  SELECT 'grocery_item_master', count(*),
         avg(CASE WHEN length(trim(account_id)) > 0 AND length(trim(connector_id)) > 0 AND length(trim(item_key)) > 0
                   AND report_date IS NOT NULL THEN 1.0 ELSE 0.0 END),
         max(ingestion_timestamp) FILTER (WHERE CAST(ingestion_timestamp AS DATE) <= DATE '2025-01-01')
  FROM grocery_item_master
  UNION ALL
  SELECT 'retail_store_master', count(*),
         avg(CASE WHEN length(trim(account_id)) > 0 AND length(trim(connector_id)) > 0 AND length(trim(store_key)) > 0
                   AND report_date IS NOT NULL THEN 1.0 ELSE 0.0 END),
         max(ingestion_timestamp) FILTER (WHERE CAST(ingestion_timestamp AS DATE) <= DATE '2025-01-01')
  FROM retail_store_master
  UNION ALL
  SELECT 'grocery_location_master', count(*),
         avg(CASE WHEN length(trim(account_id)) > 0 AND length(trim(connector_id)) > 0 AND length(trim(location_key)) > 0
                   AND report_date IS NOT NULL THEN 1.0 ELSE 0.0 END),
         max(ingestion_timestamp) FILTER (WHERE CAST(ingestion_timestamp AS DATE) <= DATE '2025-01-01')
  FROM grocery_location_master
)
SELECT table_name, row_count, completion_rate, 1.0 - completion_rate AS error_rate, last_load,
       CAST(DATE '2025-01-01' - CAST(last_load AS DATE) AS INTEGER) AS days_since_last_load
FROM f
