WITH a AS (
  SELECT count(*)::DOUBLE AS rows_, count(store_key) / count(*)::DOUBLE AS store_nonnull,
         count(DISTINCT product_key) / count(product_key)::DOUBLE AS product_unique,
         coalesce(avg(CASE WHEN sales_quantity IS NOT NULL THEN (sales_quantity BETWEEN -1000 AND 1000)::INTEGER END), 1.0)
           AS qty_in,
         coalesce(avg(CASE WHEN upc IS NOT NULL THEN regexp_full_match(upc, '[0-9]{12}')::INTEGER END), 1.0) AS upc_ok,
         avg(sales_amount::DOUBLE) AS amount_mean, stddev_samp(sales_amount::DOUBLE) AS amount_std
  FROM retail_store_sales
), cols AS (
  SELECT CASE WHEN list(column_name) = ['account_id', 'connector_id', 'ingestion_timestamp', 'report_date', 'store_key',
                                       'product_key', 'upc', 'begin_date', 'end_date', 'sales_amount', 'sales_quantity']
              THEN 1.0 ELSE 0.0 END AS order_ok
  FROM (DESCRIBE retail_store_sales)
), r AS (
  SELECT 'expect_table_row_count_to_be_between' AS name, NULL::VARCHAR AS column_name,
         coalesce(rows_ BETWEEN 1 AND 1e10, false) AS success, rows_ AS observed FROM a
  UNION ALL SELECT 'expect_table_columns_to_match_ordered_list', NULL, order_ok = 1.0, order_ok FROM cols
  UNION ALL SELECT 'expect_column_values_to_not_be_null', 'store_key', coalesce(store_nonnull >= 0.99, false), store_nonnull FROM a
  UNION ALL SELECT 'expect_column_values_to_be_unique', 'product_key', coalesce(product_unique = 1.0, false), product_unique FROM a
  UNION ALL SELECT 'expect_column_values_to_be_between', 'sales_quantity', coalesce(qty_in = 1.0, false), qty_in FROM a
  UNION ALL SELECT 'expect_column_values_to_match_regex', 'upc', coalesce(upc_ok = 1.0, false), upc_ok FROM a
  UNION ALL SELECT 'expect_column_proportion_of_unique_values_to_be_between', 'product_key',
                   coalesce(product_unique >= 0.001, false), product_unique FROM a
  UNION ALL SELECT 'expect_column_mean_to_be_between', 'sales_amount', coalesce(amount_mean BETWEEN 0 AND 500, false),
                   amount_mean FROM a
  UNION ALL SELECT 'expect_column_stdev_to_be_between', 'sales_amount', coalesce(amount_std BETWEEN 0 AND 1000, false),
                   amount_std FROM a
)
SELECT * FROM r
UNION ALL
SELECT 'success_rate', NULL, bool_and(success), sum(success::INTEGER) / 9.0 FROM r
