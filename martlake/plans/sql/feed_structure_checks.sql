WITH f AS (
  SELECT 'retail_store_sales' AS table_name, count(*) AS row_count, 11 AS column_count,
         CAST((count(*) - count(account_id)) + (count(*) - count(connector_id)) + (count(*) - count(ingestion_timestamp)) + (count(*) - count(report_date)) + (count(*) - count(store_key)) + (count(*) - count(product_key)) + (count(*) - count(upc)) + (count(*) - count(begin_date)) + (count(*) - count(end_date)) + (count(*) - count(sales_amount)) + (count(*) - count(sales_quantity)) AS BIGINT) AS null_cells,
         (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM retail_store_sales GROUP BY account_id, connector_id, ingestion_timestamp, report_date, store_key, product_key, upc, begin_date, end_date, sales_amount, sales_quantity)) AS duplicate_rows,
         list_sort(list_filter([CASE WHEN count(*) - count(account_id) > count(*) * 0.5 THEN 'account_id' END, CASE WHEN count(*) - count(connector_id) > count(*) * 0.5 THEN 'connector_id' END, CASE WHEN count(*) - count(ingestion_timestamp) > count(*) * 0.5 THEN 'ingestion_timestamp' END, CASE WHEN count(*) - count(report_date) > count(*) * 0.5 THEN 'report_date' END, CASE WHEN count(*) - count(store_key) > count(*) * 0.5 THEN 'store_key' END, CASE WHEN count(*) - count(product_key) > count(*) * 0.5 THEN 'product_key' END, CASE WHEN count(*) - count(upc) > count(*) * 0.5 THEN 'upc' END, CASE WHEN count(*) - count(begin_date) > count(*) * 0.5 THEN 'begin_date' END, CASE WHEN count(*) - count(end_date) > count(*) * 0.5 THEN 'end_date' END, CASE WHEN count(*) - count(sales_amount) > count(*) * 0.5 THEN 'sales_amount' END, CASE WHEN count(*) - count(sales_quantity) > count(*) * 0.5 THEN 'sales_quantity' END], lambda x: x IS NOT NULL)) AS mostly_null_columns
  FROM retail_store_sales
  UNION ALL
  SELECT 'grocery_location_sales' AS table_name, count(*) AS row_count, 15 AS column_count,
         CAST((count(*) - count(account_id)) + (count(*) - count(connector_id)) + (count(*) - count(ingestion_timestamp)) + (count(*) - count(report_date)) + (count(*) - count(location_key)) + (count(*) - count(item_key)) + (count(*) - count(upc)) + (count(*) - count(begin_date)) + (count(*) - count(end_date)) + (count(*) - count(sales_dollars)) + (count(*) - count(sales_units)) + (count(*) - count(regular_sales_dollars)) + (count(*) - count(regular_sales_units)) + (count(*) - count(promotional_sales_dollars)) + (count(*) - count(promotional_sales_units)) AS BIGINT) AS null_cells,
         (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM grocery_location_sales GROUP BY account_id, connector_id, ingestion_timestamp, report_date, location_key, item_key, upc, begin_date, end_date, sales_dollars, sales_units, regular_sales_dollars, regular_sales_units, promotional_sales_dollars, promotional_sales_units)) AS duplicate_rows,
         list_sort(list_filter([CASE WHEN count(*) - count(account_id) > count(*) * 0.5 THEN 'account_id' END, CASE WHEN count(*) - count(connector_id) > count(*) * 0.5 THEN 'connector_id' END, CASE WHEN count(*) - count(ingestion_timestamp) > count(*) * 0.5 THEN 'ingestion_timestamp' END, CASE WHEN count(*) - count(report_date) > count(*) * 0.5 THEN 'report_date' END, CASE WHEN count(*) - count(location_key) > count(*) * 0.5 THEN 'location_key' END, CASE WHEN count(*) - count(item_key) > count(*) * 0.5 THEN 'item_key' END, CASE WHEN count(*) - count(upc) > count(*) * 0.5 THEN 'upc' END, CASE WHEN count(*) - count(begin_date) > count(*) * 0.5 THEN 'begin_date' END, CASE WHEN count(*) - count(end_date) > count(*) * 0.5 THEN 'end_date' END, CASE WHEN count(*) - count(sales_dollars) > count(*) * 0.5 THEN 'sales_dollars' END, CASE WHEN count(*) - count(sales_units) > count(*) * 0.5 THEN 'sales_units' END, CASE WHEN count(*) - count(regular_sales_dollars) > count(*) * 0.5 THEN 'regular_sales_dollars' END, CASE WHEN count(*) - count(regular_sales_units) > count(*) * 0.5 THEN 'regular_sales_units' END, CASE WHEN count(*) - count(promotional_sales_dollars) > count(*) * 0.5 THEN 'promotional_sales_dollars' END, CASE WHEN count(*) - count(promotional_sales_units) > count(*) * 0.5 THEN 'promotional_sales_units' END], lambda x: x IS NOT NULL)) AS mostly_null_columns
  FROM grocery_location_sales
  UNION ALL
  SELECT 'retail_store_inventory' AS table_name, count(*) AS row_count, 11 AS column_count,
         CAST((count(*) - count(account_id)) + (count(*) - count(connector_id)) + (count(*) - count(ingestion_timestamp)) + (count(*) - count(report_date)) + (count(*) - count(store_key)) + (count(*) - count(product_key)) + (count(*) - count(upc)) + (count(*) - count(on_hand_quantity)) + (count(*) - count(on_hand_amount)) + (count(*) - count(on_order_quantity)) + (count(*) - count(on_order_amount)) AS BIGINT) AS null_cells,
         (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM retail_store_inventory GROUP BY account_id, connector_id, ingestion_timestamp, report_date, store_key, product_key, upc, on_hand_quantity, on_hand_amount, on_order_quantity, on_order_amount)) AS duplicate_rows,
         list_sort(list_filter([CASE WHEN count(*) - count(account_id) > count(*) * 0.5 THEN 'account_id' END, CASE WHEN count(*) - count(connector_id) > count(*) * 0.5 THEN 'connector_id' END, CASE WHEN count(*) - count(ingestion_timestamp) > count(*) * 0.5 THEN 'ingestion_timestamp' END, CASE WHEN count(*) - count(report_date) > count(*) * 0.5 THEN 'report_date' END, CASE WHEN count(*) - count(store_key) > count(*) * 0.5 THEN 'store_key' END, CASE WHEN count(*) - count(product_key) > count(*) * 0.5 THEN 'product_key' END, CASE WHEN count(*) - count(upc) > count(*) * 0.5 THEN 'upc' END, CASE WHEN count(*) - count(on_hand_quantity) > count(*) * 0.5 THEN 'on_hand_quantity' END, CASE WHEN count(*) - count(on_hand_amount) > count(*) * 0.5 THEN 'on_hand_amount' END, CASE WHEN count(*) - count(on_order_quantity) > count(*) * 0.5 THEN 'on_order_quantity' END, CASE WHEN count(*) - count(on_order_amount) > count(*) * 0.5 THEN 'on_order_amount' END], lambda x: x IS NOT NULL)) AS mostly_null_columns
  FROM retail_store_inventory
  UNION ALL
  SELECT 'grocery_location_inventory' AS table_name, count(*) AS row_count, 13 AS column_count,
         CAST((count(*) - count(account_id)) + (count(*) - count(connector_id)) + (count(*) - count(ingestion_timestamp)) + (count(*) - count(report_date)) + (count(*) - count(location_key)) + (count(*) - count(item_key)) + (count(*) - count(upc)) + (count(*) - count(on_hand_units)) + (count(*) - count(on_hand_dollars)) + (count(*) - count(on_order_units)) + (count(*) - count(on_order_dollars)) + (count(*) - count(allocated_units)) + (count(*) - count(available_units)) AS BIGINT) AS null_cells,
         (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM grocery_location_inventory GROUP BY account_id, connector_id, ingestion_timestamp, report_date, location_key, item_key, upc, on_hand_units, on_hand_dollars, on_order_units, on_order_dollars, allocated_units, available_units)) AS duplicate_rows,
         list_sort(list_filter([CASE WHEN count(*) - count(account_id) > count(*) * 0.5 THEN 'account_id' END, CASE WHEN count(*) - count(connector_id) > count(*) * 0.5 THEN 'connector_id' END, CASE WHEN count(*) - count(ingestion_timestamp) > count(*) * 0.5 THEN 'ingestion_timestamp' END, CASE WHEN count(*) - count(report_date) > count(*) * 0.5 THEN 'report_date' END, CASE WHEN count(*) - count(location_key) > count(*) * 0.5 THEN 'location_key' END, CASE WHEN count(*) - count(item_key) > count(*) * 0.5 THEN 'item_key' END, CASE WHEN count(*) - count(upc) > count(*) * 0.5 THEN 'upc' END, CASE WHEN count(*) - count(on_hand_units) > count(*) * 0.5 THEN 'on_hand_units' END, CASE WHEN count(*) - count(on_hand_dollars) > count(*) * 0.5 THEN 'on_hand_dollars' END, CASE WHEN count(*) - count(on_order_units) > count(*) * 0.5 THEN 'on_order_units' END, CASE WHEN count(*) - count(on_order_dollars) > count(*) * 0.5 THEN 'on_order_dollars' END, CASE WHEN count(*) - count(allocated_units) > count(*) * 0.5 THEN 'allocated_units' END, CASE WHEN count(*) - count(available_units) > count(*) * 0.5 THEN 'available_units' END], lambda x: x IS NOT NULL)) AS mostly_null_columns
  FROM grocery_location_inventory
  UNION ALL
  SELECT 'retail_product_master' AS table_name, count(*) AS row_count, 19 AS column_count,
         CAST((count(*) - count(account_id)) + (count(*) - count(connector_id)) + (count(*) - count(ingestion_timestamp)) + (count(*) - count(report_date)) + (count(*) - count(product_key)) + (count(*) - count(product_name)) + (count(*) - count(brand_key)) + (count(*) - count(brand)) + (count(*) - count(category_key)) + (count(*) - count(category)) + (count(*) - count(subcategory_key)) + (count(*) - count(subcategory)) + (count(*) - count(supplier_key)) + (count(*) - count(supplier_name)) + (count(*) - count(upc)) + (count(*) - count(pack_size)) + (count(*) - count(unit_of_measure)) + (count(*) - count(product_description)) + (count(*) - count(product_status)) AS BIGINT) AS null_cells,
         (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM retail_product_master GROUP BY account_id, connector_id, ingestion_timestamp, report_date, product_key, product_name, brand_key, brand, category_key, category, subcategory_key, subcategory, supplier_key, supplier_name, upc, pack_size, unit_of_measure, product_description, product_status)) AS duplicate_rows,
         list_sort(list_filter([CASE WHEN count(*) - count(account_id) > count(*) * 0.5 THEN 'account_id' END, CASE WHEN count(*) - count(connector_id) > count(*) * 0.5 THEN 'connector_id' END, CASE WHEN count(*) - count(ingestion_timestamp) > count(*) * 0.5 THEN 'ingestion_timestamp' END, CASE WHEN count(*) - count(report_date) > count(*) * 0.5 THEN 'report_date' END, CASE WHEN count(*) - count(product_key) > count(*) * 0.5 THEN 'product_key' END, CASE WHEN count(*) - count(product_name) > count(*) * 0.5 THEN 'product_name' END, CASE WHEN count(*) - count(brand_key) > count(*) * 0.5 THEN 'brand_key' END, CASE WHEN count(*) - count(brand) > count(*) * 0.5 THEN 'brand' END, CASE WHEN count(*) - count(category_key) > count(*) * 0.5 THEN 'category_key' END, CASE WHEN count(*) - count(category) > count(*) * 0.5 THEN 'category' END, CASE WHEN count(*) - count(subcategory_key) > count(*) * 0.5 THEN 'subcategory_key' END, CASE WHEN count(*) - count(subcategory) > count(*) * 0.5 THEN 'subcategory' END, CASE WHEN count(*) - count(supplier_key) > count(*) * 0.5 THEN 'supplier_key' END, CASE WHEN count(*) - count(supplier_name) > count(*) * 0.5 THEN 'supplier_name' END, CASE WHEN count(*) - count(upc) > count(*) * 0.5 THEN 'upc' END, CASE WHEN count(*) - count(pack_size) > count(*) * 0.5 THEN 'pack_size' END, CASE WHEN count(*) - count(unit_of_measure) > count(*) * 0.5 THEN 'unit_of_measure' END, CASE WHEN count(*) - count(product_description) > count(*) * 0.5 THEN 'product_description' END, CASE WHEN count(*) - count(product_status) > count(*) * 0.5 THEN 'product_status' END], lambda x: x IS NOT NULL)) AS mostly_null_columns
  FROM retail_product_master
  UNION ALL
  SELECT 'grocery_item_master' AS table_name, count(*) AS row_count, 19 AS column_count,
         CAST((count(*) - count(account_id)) + (count(*) - count(connector_id)) + (count(*) - count(ingestion_timestamp)) + (count(*) - count(report_date)) + (count(*) - count(item_key)) + (count(*) - count(item_name)) + (count(*) - count(brand_key)) + (count(*) - count(brand)) + (count(*) - count(category_key)) + (count(*) - count(category)) + (count(*) - count(sub_category_key)) + (count(*) - count(sub_category)) + (count(*) - count(supplier_key)) + (count(*) - count(supplier_name)) + (count(*) - count(upc)) + (count(*) - count(pack_size)) + (count(*) - count(unit_of_measure)) + (count(*) - count(item_description)) + (count(*) - count(item_status)) AS BIGINT) AS null_cells,
         (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM grocery_item_master GROUP BY account_id, connector_id, ingestion_timestamp, report_date, item_key, item_name, brand_key, brand, category_key, category, sub_category_key, sub_category, supplier_key, supplier_name, upc, pack_size, unit_of_measure, item_description, item_status)) AS duplicate_rows,
         list_sort(list_filter([CASE WHEN count(*) - count(account_id) > count(*) * 0.5 THEN 'account_id' END, CASE WHEN count(*) - count(connector_id) > count(*) * 0.5 THEN 'connector_id' END, CASE WHEN count(*) - count(ingestion_timestamp) > count(*) * 0.5 THEN 'ingestion_timestamp' END, CASE WHEN count(*) - count(report_date) > count(*) * 0.5 THEN 'report_date' END, CASE WHEN count(*) - count(item_key) > count(*) * 0.5 THEN 'item_key' END, CASE WHEN count(*) - count(item_name) > count(*) * 0.5 THEN 'item_name' END, CASE WHEN count(*) - count(brand_key) > count(*) * 0.5 THEN 'brand_key' END, CASE WHEN count(*) - count(brand) > count(*) * 0.5 THEN 'brand' END, CASE WHEN count(*) - count(category_key) > count(*) * 0.5 THEN 'category_key' END, CASE WHEN count(*) - count(category) > count(*) * 0.5 THEN 'category' END, CASE WHEN count(*) - count(sub_category_key) > count(*) * 0.5 THEN 'sub_category_key' END, CASE WHEN count(*) - count(sub_category) > count(*) * 0.5 THEN 'sub_category' END, CASE WHEN count(*) - count(supplier_key) > count(*) * 0.5 THEN 'supplier_key' END, CASE WHEN count(*) - count(supplier_name) > count(*) * 0.5 THEN 'supplier_name' END, CASE WHEN count(*) - count(upc) > count(*) * 0.5 THEN 'upc' END, CASE WHEN count(*) - count(pack_size) > count(*) * 0.5 THEN 'pack_size' END, CASE WHEN count(*) - count(unit_of_measure) > count(*) * 0.5 THEN 'unit_of_measure' END, CASE WHEN count(*) - count(item_description) > count(*) * 0.5 THEN 'item_description' END, CASE WHEN count(*) - count(item_status) > count(*) * 0.5 THEN 'item_status' END], lambda x: x IS NOT NULL)) AS mostly_null_columns
  FROM grocery_item_master
  UNION ALL
  SELECT 'retail_store_master' AS table_name, count(*) AS row_count, 24 AS column_count,
         CAST((count(*) - count(account_id)) + (count(*) - count(connector_id)) + (count(*) - count(ingestion_timestamp)) + (count(*) - count(report_date)) + (count(*) - count(chain_key)) + (count(*) - count(chain)) + (count(*) - count(store_key)) + (count(*) - count(store_name)) + (count(*) - count(store_number)) + (count(*) - count(store_type)) + (count(*) - count(store_address)) + (count(*) - count(store_city)) + (count(*) - count(store_state)) + (count(*) - count(store_zip)) + (count(*) - count(store_country)) + (count(*) - count(store_latitude)) + (count(*) - count(store_longitude)) + (count(*) - count(store_manager)) + (count(*) - count(store_phone)) + (count(*) - count(store_status)) + (count(*) - count(district_key)) + (count(*) - count(district)) + (count(*) - count(region_key)) + (count(*) - count(region)) AS BIGINT) AS null_cells,
         (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM retail_store_master GROUP BY account_id, connector_id, ingestion_timestamp, report_date, chain_key, chain, store_key, store_name, store_number, store_type, store_address, store_city, store_state, store_zip, store_country, store_latitude, store_longitude, store_manager, store_phone, store_status, district_key, district, region_key, region)) AS duplicate_rows,
         list_sort(list_filter([CASE WHEN count(*) - count(account_id) > count(*) * 0.5 THEN 'account_id' END, CASE WHEN count(*) - count(connector_id) > count(*) * 0.5 THEN 'connector_id' END, CASE WHEN count(*) - count(ingestion_timestamp) > count(*) * 0.5 THEN 'ingestion_timestamp' END, CASE WHEN count(*) - count(report_date) > count(*) * 0.5 THEN 'report_date' END, CASE WHEN count(*) - count(chain_key) > count(*) * 0.5 THEN 'chain_key' END, CASE WHEN count(*) - count(chain) > count(*) * 0.5 THEN 'chain' END, CASE WHEN count(*) - count(store_key) > count(*) * 0.5 THEN 'store_key' END, CASE WHEN count(*) - count(store_name) > count(*) * 0.5 THEN 'store_name' END, CASE WHEN count(*) - count(store_number) > count(*) * 0.5 THEN 'store_number' END, CASE WHEN count(*) - count(store_type) > count(*) * 0.5 THEN 'store_type' END, CASE WHEN count(*) - count(store_address) > count(*) * 0.5 THEN 'store_address' END, CASE WHEN count(*) - count(store_city) > count(*) * 0.5 THEN 'store_city' END, CASE WHEN count(*) - count(store_state) > count(*) * 0.5 THEN 'store_state' END, CASE WHEN count(*) - count(store_zip) > count(*) * 0.5 THEN 'store_zip' END, CASE WHEN count(*) - count(store_country) > count(*) * 0.5 THEN 'store_country' END, CASE WHEN count(*) - count(store_latitude) > count(*) * 0.5 THEN 'store_latitude' END, CASE WHEN count(*) - count(store_longitude) > count(*) * 0.5 THEN 'store_longitude' END, CASE WHEN count(*) - count(store_manager) > count(*) * 0.5 THEN 'store_manager' END, CASE WHEN count(*) - count(store_phone) > count(*) * 0.5 THEN 'store_phone' END, CASE WHEN count(*) - count(store_status) > count(*) * 0.5 THEN 'store_status' END, CASE WHEN count(*) - count(district_key) > count(*) * 0.5 THEN 'district_key' END, CASE WHEN count(*) - count(district) > count(*) * 0.5 THEN 'district' END, CASE WHEN count(*) - count(region_key) > count(*) * 0.5 THEN 'region_key' END, CASE WHEN count(*) - count(region) > count(*) * 0.5 THEN 'region' END], lambda x: x IS NOT NULL)) AS mostly_null_columns
  FROM retail_store_master
  UNION ALL
  SELECT 'grocery_location_master' AS table_name, count(*) AS row_count, 24 AS column_count,
         CAST((count(*) - count(account_id)) + (count(*) - count(connector_id)) + (count(*) - count(ingestion_timestamp)) + (count(*) - count(report_date)) + (count(*) - count(chain_key)) + (count(*) - count(chain)) + (count(*) - count(location_key)) + (count(*) - count(location_name)) + (count(*) - count(location_number)) + (count(*) - count(location_type)) + (count(*) - count(location_address)) + (count(*) - count(location_city)) + (count(*) - count(location_state)) + (count(*) - count(location_zip)) + (count(*) - count(location_country)) + (count(*) - count(location_latitude)) + (count(*) - count(location_longitude)) + (count(*) - count(location_manager)) + (count(*) - count(location_phone)) + (count(*) - count(location_status)) + (count(*) - count(district_key)) + (count(*) - count(district)) + (count(*) - count(region_key)) + (count(*) - count(region)) AS BIGINT) AS null_cells,
         (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM grocery_location_master GROUP BY account_id, connector_id, ingestion_timestamp, report_date, chain_key, chain, location_key, location_name, location_number, location_type, location_address, location_city, location_state, location_zip, location_country, location_latitude, location_longitude, location_manager, location_phone, location_status, district_key, district, region_key, region)) AS duplicate_rows,
         list_sort(list_filter([CASE WHEN count(*) - count(account_id) > count(*) * 0.5 THEN 'account_id' END, CASE WHEN count(*) - count(connector_id) > count(*) * 0.5 THEN 'connector_id' END, CASE WHEN count(*) - count(ingestion_timestamp) > count(*) * 0.5 THEN 'ingestion_timestamp' END, CASE WHEN count(*) - count(report_date) > count(*) * 0.5 THEN 'report_date' END, CASE WHEN count(*) - count(chain_key) > count(*) * 0.5 THEN 'chain_key' END, CASE WHEN count(*) - count(chain) > count(*) * 0.5 THEN 'chain' END, CASE WHEN count(*) - count(location_key) > count(*) * 0.5 THEN 'location_key' END, CASE WHEN count(*) - count(location_name) > count(*) * 0.5 THEN 'location_name' END, CASE WHEN count(*) - count(location_number) > count(*) * 0.5 THEN 'location_number' END, CASE WHEN count(*) - count(location_type) > count(*) * 0.5 THEN 'location_type' END, CASE WHEN count(*) - count(location_address) > count(*) * 0.5 THEN 'location_address' END, CASE WHEN count(*) - count(location_city) > count(*) * 0.5 THEN 'location_city' END, CASE WHEN count(*) - count(location_state) > count(*) * 0.5 THEN 'location_state' END, CASE WHEN count(*) - count(location_zip) > count(*) * 0.5 THEN 'location_zip' END, CASE WHEN count(*) - count(location_country) > count(*) * 0.5 THEN 'location_country' END, CASE WHEN count(*) - count(location_latitude) > count(*) * 0.5 THEN 'location_latitude' END, CASE WHEN count(*) - count(location_longitude) > count(*) * 0.5 THEN 'location_longitude' END, CASE WHEN count(*) - count(location_manager) > count(*) * 0.5 THEN 'location_manager' END, CASE WHEN count(*) - count(location_phone) > count(*) * 0.5 THEN 'location_phone' END, CASE WHEN count(*) - count(location_status) > count(*) * 0.5 THEN 'location_status' END, CASE WHEN count(*) - count(district_key) > count(*) * 0.5 THEN 'district_key' END, CASE WHEN count(*) - count(district) > count(*) * 0.5 THEN 'district' END, CASE WHEN count(*) - count(region_key) > count(*) * 0.5 THEN 'region_key' END, CASE WHEN count(*) - count(region) > count(*) * 0.5 THEN 'region' END], lambda x: x IS NOT NULL)) AS mostly_null_columns
  FROM grocery_location_master
)
SELECT table_name, row_count, CAST(column_count AS INTEGER) AS column_count, null_cells,
       CAST(duplicate_rows AS BIGINT) AS duplicate_rows, mostly_null_columns,
       CAST([] AS VARCHAR[]) AS missing_required, true AS valid
FROM f
