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
), counts AS (
  SELECT 'retail_store_sales' AS feed,
         (SELECT count(*) FROM retail_store_sales WHERE CAST(ingestion_timestamp AS DATE) = DATE '2024-12-20') AS raw_count,
         (SELECT count(*) FROM rc WHERE CAST(ingestion_timestamp AS DATE) = DATE '2024-12-20') AS loaded_count
  UNION ALL
  SELECT 'grocery_location_sales',
         (SELECT count(*) FROM grocery_location_sales WHERE CAST(ingestion_timestamp AS DATE) = DATE '2024-12-20'),
         (SELECT count(*) FROM gc WHERE CAST(ingestion_timestamp AS DATE) = DATE '2024-12-20')
)
SELECT feed, raw_count, loaded_count, CASE WHEN raw_count = loaded_count THEN 'pass' ELSE 'fail' END AS status
FROM counts
