WITH loads AS (
  SELECT 'retail_store_sales' AS table_name, max(ingestion_timestamp) FILTER (WHERE ingestion_timestamp <= TIMESTAMPTZ '2025-01-01 00:00:00+00') AS max_loaded FROM retail_store_sales
  UNION ALL SELECT 'grocery_location_sales', max(ingestion_timestamp) FILTER (WHERE ingestion_timestamp <= TIMESTAMPTZ '2025-01-01 00:00:00+00') FROM grocery_location_sales
  UNION ALL SELECT 'retail_store_inventory', max(ingestion_timestamp) FILTER (WHERE ingestion_timestamp <= TIMESTAMPTZ '2025-01-01 00:00:00+00') FROM retail_store_inventory
  UNION ALL SELECT 'grocery_location_inventory', max(ingestion_timestamp) FILTER (WHERE ingestion_timestamp <= TIMESTAMPTZ '2025-01-01 00:00:00+00') FROM grocery_location_inventory
  UNION ALL SELECT 'retail_product_master', max(ingestion_timestamp) FILTER (WHERE ingestion_timestamp <= TIMESTAMPTZ '2025-01-01 00:00:00+00') FROM retail_product_master
  UNION ALL SELECT 'grocery_item_master', max(ingestion_timestamp) FILTER (WHERE ingestion_timestamp <= TIMESTAMPTZ '2025-01-01 00:00:00+00') FROM grocery_item_master
  UNION ALL SELECT 'retail_store_master', max(ingestion_timestamp) FILTER (WHERE ingestion_timestamp <= TIMESTAMPTZ '2025-01-01 00:00:00+00') FROM retail_store_master
  UNION ALL SELECT 'grocery_location_master', max(ingestion_timestamp) FILTER (WHERE ingestion_timestamp <= TIMESTAMPTZ '2025-01-01 00:00:00+00') FROM grocery_location_master
)
SELECT table_name, max_loaded,
       CAST(floor((epoch(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch(max_loaded)) / 3600) AS BIGINT) AS hours_since,
       CASE WHEN max_loaded IS NULL
              OR floor((epoch(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch(max_loaded)) / 3600) > 26
            THEN 'STALE' ELSE 'FRESH' END AS status
FROM loads
