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
), conformed AS (
  SELECT 'retail_connector' AS retailer, account_id, CAST(connector_id AS VARCHAR) AS connector_id,
         UPPER(NULLIF(regexp_replace(replace(store_key, chr(26), ' '), '^\s+|\s+$', '', 'g'), '')) AS store_key, UPPER(NULLIF(regexp_replace(replace(product_key, chr(26), ' '), '^\s+|\s+$', '', 'g'), '')) AS product_key, UPPER(NULLIF(regexp_replace(replace(upc, chr(26), ' '), '^\s+|\s+$', '', 'g'), '')) AS upc,
         end_date AS date_key, begin_date, report_date, ingestion_timestamp,
         coalesce(sales_amount, 0) AS sales_amount, coalesce(sales_quantity, 0) AS sales_quantity,
         CAST(NULL AS DECIMAL(18,4)) AS regular_amount, CAST(NULL AS DECIMAL(18,4)) AS regular_quantity,
         CAST(NULL AS DECIMAL(18,4)) AS promotional_amount, CAST(NULL AS DECIMAL(18,4)) AS promotional_quantity
  FROM rc
  UNION ALL
  SELECT 'grocery_connector', account_id, CAST(connector_id AS VARCHAR), UPPER(NULLIF(regexp_replace(replace(store_key, chr(26), ' '), '^\s+|\s+$', '', 'g'), '')), UPPER(NULLIF(regexp_replace(replace(product_key, chr(26), ' '), '^\s+|\s+$', '', 'g'), '')),
         UPPER(NULLIF(regexp_replace(replace(upc, chr(26), ' '), '^\s+|\s+$', '', 'g'), '')), end_date, begin_date, report_date, ingestion_timestamp,
         coalesce(sales_amount, 0), coalesce(sales_quantity, 0), coalesce(regular_sales_dollars, 0),
         coalesce(regular_sales_units, 0), coalesce(promotional_sales_dollars, 0), coalesce(promotional_sales_units, 0)
  FROM gc
)
SELECT * FROM conformed
