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
)
SELECT retailer,
       md5(coalesce(account_id, '_null_') || '-' || coalesce(connector_id, '_null_') || '-' || coalesce(store_key, '_null_')
           || '-' || coalesce(product_key, '_null_') || '-' || coalesce(CAST(date_key AS VARCHAR), '_null_')) AS sales_id,
       account_id, connector_id,
       md5(coalesce(account_id, '_null_') || '-' || coalesce(connector_id, '_null_') || '-' || coalesce(store_key, '_null_')) AS store_id,
       md5(coalesce(account_id, '_null_') || '-' || coalesce(connector_id, '_null_') || '-' || coalesce(product_key, '_null_')) AS product_id,
       date_key, sales_quantity, sales_amount,
       CASE WHEN q4 <> 0 THEN CAST(CAST(sign(a4) * sign(q4) * ((2 * abs(a4) * 10000 + abs(q4)) // (2 * abs(q4)))
                                       AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(18,4)) END
         AS avg_selling_price,
       md5(coalesce(account_id, '_null_') || '-' || coalesce(connector_id, '_null_') || '-' || retailer) AS retailer_id
FROM scaled
