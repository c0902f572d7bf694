WITH d AS (
  SELECT 'retail_store_sales' AS table_name, CAST(ingestion_timestamp AS DATE) AS run_date,
         (count(account_id) + count(connector_id) + count(ingestion_timestamp) + count(report_date) + count(store_key)
          + count(product_key) + count(upc) + count(begin_date) + count(end_date) + count(sales_amount)
          + count(sales_quantity)) / (11.0 * count(*)) AS score
  FROM retail_store_sales GROUP BY ALL
  UNION ALL
  SELECT 'grocery_location_sales', CAST(ingestion_timestamp AS DATE),
         (count(account_id) + count(connector_id) + count(ingestion_timestamp) + count(report_date) + count(location_key)
          + count(item_key) + count(upc) + count(begin_date) + count(end_date) + count(sales_dollars) + count(sales_units)
          + count(regular_sales_dollars) + count(regular_sales_units) + count(promotional_sales_dollars)
          + count(promotional_sales_units)) / (15.0 * count(*))
  FROM grocery_location_sales GROUP BY ALL
  UNION ALL
  SELECT 'retail_store_inventory', CAST(ingestion_timestamp AS DATE),
         (count(account_id) + count(connector_id) + count(ingestion_timestamp) + count(report_date) + count(store_key)
          + count(product_key) + count(upc) + count(on_hand_quantity) + count(on_hand_amount) + count(on_order_quantity)
          + count(on_order_amount)) / (11.0 * count(*))
  FROM retail_store_inventory GROUP BY ALL
  UNION ALL
  SELECT 'grocery_location_inventory', CAST(ingestion_timestamp AS DATE),
         (count(account_id) + count(connector_id) + count(ingestion_timestamp) + count(report_date) + count(location_key)
          + count(item_key) + count(upc) + count(on_hand_units) + count(on_hand_dollars) + count(on_order_units)
          + count(on_order_dollars) + count(allocated_units) + count(available_units)) / (13.0 * count(*))
  FROM grocery_location_inventory GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY run_date DESC) AS rk,
         count(*) OVER (PARTITION BY table_name) AS runs
  FROM d
), l AS (
  SELECT table_name, runs, score, (least(runs, 10) - rk)::DOUBLE AS x FROM r WHERE rk <= 10
)
SELECT table_name, max(runs) AS runs, avg(score) AS mean_score,
       CASE WHEN max(runs) >= 10 THEN regr_slope(score, x) END AS slope,
       CASE WHEN max(runs) < 10 THEN 'insufficient' WHEN regr_slope(score, x) > 0.01 THEN 'improving'
            WHEN regr_slope(score, x) < -0.01 THEN 'declining' ELSE 'stable' END AS trend
FROM l GROUP BY table_name
