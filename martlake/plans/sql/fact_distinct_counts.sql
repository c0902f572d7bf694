WITH rk AS (
  SELECT account_id, connector_id,
         NULLIF(UPPER(regexp_replace(replace(store_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS store_key,
         NULLIF(UPPER(regexp_replace(replace(product_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS product_key,
         end_date, begin_date, report_date, ingestion_timestamp, upc, sales_amount, sales_quantity
  FROM retail_store_sales
), rc AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY account_id, connector_id, store_key, product_key, end_date
             ORDER BY report_date DESC NULLS LAST, ingestion_timestamp DESC, sales_amount DESC NULLS LAST,
                      sales_quantity DESC NULLS LAST, upc NULLS LAST, begin_date NULLS LAST) AS rn
    FROM rk WHERE account_id IS NOT NULL AND connector_id IS NOT NULL AND store_key IS NOT NULL
              AND product_key IS NOT NULL AND end_date IS NOT NULL) WHERE rn = 1
), gk AS (
  SELECT account_id, connector_id,
         NULLIF(UPPER(regexp_replace(replace(location_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS store_key,
         NULLIF(UPPER(regexp_replace(replace(item_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS product_key,
         end_date, begin_date, report_date, ingestion_timestamp, upc, sales_dollars AS sales_amount,
         sales_units AS sales_quantity, regular_sales_dollars, regular_sales_units, promotional_sales_dollars,
         promotional_sales_units
  FROM grocery_location_sales
), gc AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY account_id, connector_id, store_key, product_key, end_date
             ORDER BY report_date DESC NULLS LAST, ingestion_timestamp DESC, sales_amount DESC NULLS LAST,
                      sales_quantity DESC NULLS LAST, upc NULLS LAST, begin_date NULLS LAST,
                      regular_sales_dollars NULLS LAST, regular_sales_units NULLS LAST,
                      promotional_sales_dollars NULLS LAST, promotional_sales_units NULLS LAST) AS rn
    FROM gk WHERE account_id IS NOT NULL AND connector_id IS NOT NULL AND store_key IS NOT NULL
              AND product_key IS NOT NULL AND end_date IS NOT NULL) WHERE rn = 1
), clean AS (
  SELECT 'retail_connector' AS retailer, account_id, CAST(connector_id AS VARCHAR) AS connector_id,
         UPPER(NULLIF(regexp_replace(replace(store_key, chr(26), ' '), '^\s+|\s+$', '', 'g'), '')) AS store_key,
         UPPER(NULLIF(regexp_replace(replace(product_key, chr(26), ' '), '^\s+|\s+$', '', 'g'), '')) AS product_key,
         end_date AS date_key, coalesce(sales_amount, 0) AS sales_amount, coalesce(sales_quantity, 0) AS sales_quantity
  FROM rc
  UNION ALL
  SELECT 'grocery_connector', account_id, CAST(connector_id AS VARCHAR),
         UPPER(NULLIF(regexp_replace(replace(store_key, chr(26), ' '), '^\s+|\s+$', '', 'g'), '')),
         UPPER(NULLIF(regexp_replace(replace(product_key, chr(26), ' '), '^\s+|\s+$', '', 'g'), '')),
         end_date, coalesce(sales_amount, 0), coalesce(sales_quantity, 0)
  FROM gc
), scaled AS (
  SELECT *, CAST(sales_amount * 10000 AS HUGEINT) AS a4, CAST(sales_quantity * 10000 AS HUGEINT) AS q4
  FROM clean WHERE date_key < DATE '2025-01-01' AND year(date_key) > 2015
),
irk AS (
  SELECT account_id, connector_id,
         NULLIF(UPPER(regexp_replace(replace(store_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS store_key,
         NULLIF(UPPER(regexp_replace(replace(product_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS product_key,
         report_date, ingestion_timestamp, upc, on_hand_quantity, on_hand_amount, on_order_quantity, on_order_amount
  FROM retail_store_inventory
), irc AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY account_id, connector_id, store_key, product_key, report_date
      ORDER BY ingestion_timestamp DESC, on_hand_quantity DESC NULLS LAST, on_hand_amount DESC NULLS LAST,
               upc NULLS LAST, on_order_quantity NULLS LAST, on_order_amount NULLS LAST) AS rn
    FROM irk WHERE account_id IS NOT NULL AND connector_id IS NOT NULL AND store_key IS NOT NULL
              AND product_key IS NOT NULL AND report_date IS NOT NULL) WHERE rn = 1
), igk AS (
  SELECT account_id, connector_id,
         NULLIF(UPPER(regexp_replace(replace(location_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS store_key,
         NULLIF(UPPER(regexp_replace(replace(item_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS product_key,
         report_date, ingestion_timestamp, upc, on_hand_units AS on_hand_quantity, on_hand_dollars AS on_hand_amount,
         on_order_units AS on_order_quantity, on_order_dollars AS on_order_amount, allocated_units, available_units
  FROM grocery_location_inventory
), igc AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY account_id, connector_id, store_key, product_key, report_date
      ORDER BY ingestion_timestamp DESC, on_hand_quantity DESC NULLS LAST, on_hand_amount DESC NULLS LAST,
               upc NULLS LAST, on_order_quantity NULLS LAST, on_order_amount NULLS LAST,
               allocated_units NULLS LAST, available_units NULLS LAST) AS rn
    FROM igk WHERE account_id IS NOT NULL AND connector_id IS NOT NULL AND store_key IS NOT NULL
              AND product_key IS NOT NULL AND report_date IS NOT NULL) WHERE rn = 1
), iclean AS (
  SELECT 'retail_connector' AS retailer, account_id, CAST(connector_id AS VARCHAR) AS connector_id,
         UPPER(NULLIF(regexp_replace(replace(store_key, chr(26), ' '), '^\s+|\s+$', '', 'g'), '')) AS store_key,
         UPPER(NULLIF(regexp_replace(replace(product_key, chr(26), ' '), '^\s+|\s+$', '', 'g'), '')) AS product_key,
         report_date AS date_key, coalesce(on_hand_quantity, 0) AS on_hand_quantity,
         coalesce(on_hand_amount, 0) AS on_hand_amount, coalesce(on_order_quantity, 0) AS on_order_quantity,
         coalesce(on_order_amount, 0) AS on_order_amount
  FROM irc
  UNION ALL
  SELECT 'grocery_connector', account_id, CAST(connector_id AS VARCHAR),
         UPPER(NULLIF(regexp_replace(replace(store_key, chr(26), ' '), '^\s+|\s+$', '', 'g'), '')),
         UPPER(NULLIF(regexp_replace(replace(product_key, chr(26), ' '), '^\s+|\s+$', '', 'g'), '')),
         report_date, coalesce(on_hand_quantity, 0), coalesce(on_hand_amount, 0), coalesce(on_order_quantity, 0),
         coalesce(on_order_amount, 0)
  FROM igc
), iscaled AS (
  SELECT *, CAST(on_hand_amount * 10000 AS HUGEINT) AS ha, CAST(on_hand_quantity * 10000 AS HUGEINT) AS hq,
         CAST(on_order_amount * 10000 AS HUGEINT) AS oa, CAST(on_order_quantity * 10000 AS HUGEINT) AS oq
  FROM iclean WHERE date_key < DATE '2025-01-01' AND year(date_key) > 2015
),
facts AS (
  SELECT 'sales' AS fact, retailer, date_key,
         md5(coalesce(account_id, '_null_') || '-' || coalesce(connector_id, '_null_') || '-' || coalesce(product_key, '_null_')) AS product_id,
         md5(coalesce(account_id, '_null_') || '-' || coalesce(connector_id, '_null_') || '-' || coalesce(store_key, '_null_')) AS store_id
  FROM scaled
  UNION ALL
  SELECT 'inventory', retailer, date_key,
         md5(coalesce(account_id, '_null_') || '-' || coalesce(connector_id, '_null_') || '-' || coalesce(product_key, '_null_')),
         md5(coalesce(account_id, '_null_') || '-' || coalesce(connector_id, '_null_') || '-' || coalesce(store_key, '_null_'))
  FROM iscaled
)
SELECT fact, retailer, date_trunc('month', date_key)::DATE AS month, count(*) AS record_count,
       count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS product_count,
       count(DISTINCT store_id) + max(CASE WHEN store_id IS NULL THEN 1 ELSE 0 END) AS store_count
FROM facts GROUP BY ALL
