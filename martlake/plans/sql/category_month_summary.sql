WITH
-- current sales rows of both connectors, cleaned and conformed
rk AS (
  SELECT account_id, connector_id,
         NULLIF(UPPER(regexp_replace(replace(store_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS store_key,
         NULLIF(UPPER(regexp_replace(replace(product_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS product_key,
         end_date, begin_date, report_date, ingestion_timestamp, upc, sales_amount, sales_quantity
  FROM retail_store_sales
), rv AS (
  SELECT * FROM rk WHERE account_id IS NOT NULL AND connector_id IS NOT NULL AND store_key IS NOT NULL
                     AND product_key IS NOT NULL AND end_date IS NOT NULL
), rc AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY account_id, connector_id, store_key, product_key, end_date
      ORDER BY report_date DESC NULLS LAST, ingestion_timestamp DESC, sales_amount DESC NULLS LAST,
               sales_quantity DESC NULLS LAST, upc NULLS LAST, begin_date NULLS LAST) AS rn FROM rv) WHERE rn = 1
), gk AS (
  SELECT account_id, connector_id,
         NULLIF(UPPER(regexp_replace(replace(location_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS store_key,
         NULLIF(UPPER(regexp_replace(replace(item_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS product_key,
         end_date, begin_date, report_date, ingestion_timestamp, upc, sales_dollars AS sales_amount,
         sales_units AS sales_quantity, regular_sales_dollars, regular_sales_units, promotional_sales_dollars,
         promotional_sales_units
  FROM grocery_location_sales
), gv AS (
  SELECT * FROM gk WHERE account_id IS NOT NULL AND connector_id IS NOT NULL AND store_key IS NOT NULL
                     AND product_key IS NOT NULL AND end_date IS NOT NULL
), gc AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY account_id, connector_id, store_key, product_key, end_date
      ORDER BY report_date DESC NULLS LAST, ingestion_timestamp DESC, sales_amount DESC NULLS LAST,
               sales_quantity DESC NULLS LAST, upc NULLS LAST, begin_date NULLS LAST,
               regular_sales_dollars NULLS LAST, regular_sales_units NULLS LAST,
               promotional_sales_dollars NULLS LAST, promotional_sales_units NULLS LAST) AS rn FROM gv) WHERE rn = 1
), fact AS (
  SELECT 'retail_connector' AS retailer, account_id, CAST(connector_id AS VARCHAR) AS connector_id, store_key,
         product_key, end_date AS date_key, coalesce(sales_amount, 0) AS sales_amount,
         coalesce(sales_quantity, 0) AS sales_quantity
  FROM rc WHERE end_date < DATE '2025-01-01' AND year(end_date) > 2015
  UNION ALL
  SELECT 'grocery_connector', account_id, CAST(connector_id AS VARCHAR), store_key, product_key, end_date,
         coalesce(sales_amount, 0), coalesce(sales_quantity, 0)
  FROM gc WHERE end_date < DATE '2025-01-01' AND year(end_date) > 2015
),
-- inventory keys of both connectors
ik AS (
  SELECT 'retail_connector' AS retailer, account_id, connector_id,
         NULLIF(UPPER(regexp_replace(replace(store_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS store_key,
         NULLIF(UPPER(regexp_replace(replace(product_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS product_key,
         report_date, ingestion_timestamp
  FROM retail_store_inventory
  UNION ALL
  SELECT 'grocery_connector', account_id, connector_id,
         NULLIF(UPPER(regexp_replace(replace(location_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), ''),
         NULLIF(UPPER(regexp_replace(replace(item_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), ''),
         report_date, ingestion_timestamp
  FROM grocery_location_inventory
), iv AS (
  SELECT * FROM ik WHERE account_id IS NOT NULL AND connector_id IS NOT NULL AND store_key IS NOT NULL
                     AND product_key IS NOT NULL AND report_date IS NOT NULL
), sv AS (
  SELECT 'retail_connector' AS retailer, account_id, connector_id, store_key, product_key, report_date,
         ingestion_timestamp FROM rv
  UNION ALL
  SELECT 'grocery_connector', account_id, connector_id, store_key, product_key, report_date, ingestion_timestamp
  FROM gv
),
-- product masters: all rows cleaned, and the current row per key
pm AS (
  SELECT 'retail_connector' AS retailer, account_id, connector_id, report_date, ingestion_timestamp,
         NULLIF(UPPER(regexp_replace(replace(product_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS product_key,
         product_name, category_key, category
  FROM retail_product_master
  UNION ALL
  SELECT 'grocery_connector', account_id, connector_id, report_date, ingestion_timestamp,
         NULLIF(UPPER(regexp_replace(replace(item_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), ''),
         item_name, category_key, category
  FROM grocery_item_master
), pmc AS (
  SELECT retailer, account_id, connector_id, report_date, ingestion_timestamp, product_key,
         UPPER(NULLIF(regexp_replace(replace(category_key, chr(26), ' '), '^\s+|\s+$', '', 'g'), '')) AS category_key,
         UPPER(NULLIF(regexp_replace(replace(category, chr(26), ' '), '^\s+|\s+$', '', 'g'), '')) AS category,
         product_name
  FROM pm WHERE account_id IS NOT NULL AND connector_id IS NOT NULL
), pcur AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY retailer, account_id, connector_id, product_key
      ORDER BY report_date DESC NULLS LAST, ingestion_timestamp DESC, product_name ASC NULLS LAST) AS rn
    FROM pmc WHERE product_key IS NOT NULL) WHERE rn = 1
), cat_names AS (
  SELECT retailer, account_id, connector_id, category_key, category FROM (
    SELECT *, row_number() OVER (
      PARTITION BY retailer, account_id, connector_id, category_key
      ORDER BY report_date DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, category ASC) AS rn
    FROM pmc WHERE category_key IS NOT NULL AND category IS NOT NULL) WHERE rn = 1
), pkeys AS (
  SELECT retailer, account_id, connector_id, product_key, category_key FROM pcur
  UNION
  SELECT retailer, account_id, connector_id, product_key, NULL FROM sv
  WHERE NOT EXISTS (SELECT 1 FROM pcur p WHERE p.retailer = sv.retailer AND p.account_id = sv.account_id
                    AND p.connector_id = sv.connector_id AND p.product_key = sv.product_key)
  UNION
  SELECT retailer, account_id, connector_id, product_key, NULL FROM iv
  WHERE NOT EXISTS (SELECT 1 FROM pcur p WHERE p.retailer = iv.retailer AND p.account_id = iv.account_id
                    AND p.connector_id = iv.connector_id AND p.product_key = iv.product_key)
), pdim AS (
  SELECT k.retailer, md5(k.account_id || '-' || k.connector_id || '-' || k.product_key) AS product_id, c.category
  FROM pkeys k LEFT JOIN cat_names c
    ON c.retailer = k.retailer AND c.account_id = k.account_id AND c.connector_id = k.connector_id
   AND c.category_key = k.category_key
),
-- store masters: current row per key, region names
smr AS (
  SELECT 'retail_connector' AS retailer, account_id, connector_id, report_date, ingestion_timestamp,
         NULLIF(UPPER(regexp_replace(replace(store_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS store_key,
         store_name, region_key, region
  FROM retail_store_master
  UNION ALL
  SELECT 'grocery_connector', account_id, connector_id, report_date, ingestion_timestamp,
         NULLIF(UPPER(regexp_replace(replace(location_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), ''),
         location_name, region_key, region
  FROM grocery_location_master
), smc AS (
  SELECT retailer, account_id, connector_id, report_date, ingestion_timestamp, store_key, store_name,
         UPPER(NULLIF(regexp_replace(replace(region_key, chr(26), ' '), '^\s+|\s+$', '', 'g'), '')) AS region_key,
         UPPER(NULLIF(regexp_replace(replace(region, chr(26), ' '), '^\s+|\s+$', '', 'g'), '')) AS region
  FROM smr WHERE account_id IS NOT NULL AND connector_id IS NOT NULL
), scur AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY retailer, account_id, connector_id, store_key
      ORDER BY report_date DESC NULLS LAST, ingestion_timestamp DESC, store_name ASC NULLS LAST) AS rn
    FROM smc WHERE store_key IS NOT NULL) WHERE rn = 1
), region_names AS (
  SELECT retailer, account_id, connector_id, region_key, region FROM (
    SELECT *, row_number() OVER (
      PARTITION BY retailer, account_id, connector_id, region_key
      ORDER BY report_date DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, region ASC) AS rn
    FROM smc WHERE region_key IS NOT NULL AND region IS NOT NULL) WHERE rn = 1
), skeys AS (
  SELECT retailer, account_id, connector_id, store_key, region_key FROM scur
  UNION
  SELECT retailer, account_id, connector_id, store_key, NULL FROM sv
  WHERE NOT EXISTS (SELECT 1 FROM scur s WHERE s.retailer = sv.retailer AND s.account_id = sv.account_id
                    AND s.connector_id = sv.connector_id AND s.store_key = sv.store_key)
  UNION
  SELECT retailer, account_id, connector_id, store_key, NULL FROM iv
  WHERE NOT EXISTS (SELECT 1 FROM scur s WHERE s.retailer = iv.retailer AND s.account_id = iv.account_id
                    AND s.connector_id = iv.connector_id AND s.store_key = iv.store_key)
), sdim AS (
  SELECT k.retailer, md5(k.account_id || '-' || k.connector_id || '-' || k.store_key) AS store_id, r.region
  FROM skeys k LEFT JOIN region_names r
    ON r.retailer = k.retailer AND r.account_id = k.account_id AND r.connector_id = k.connector_id
   AND r.region_key = k.region_key
), widened AS (
  SELECT f.retailer, f.date_key, f.sales_amount, f.sales_quantity, p.category, s.region, p.product_id
  FROM fact f
  JOIN pdim p ON p.retailer = f.retailer
             AND p.product_id = md5(f.account_id || '-' || f.connector_id || '-' || f.product_key)
  JOIN sdim s ON s.retailer = f.retailer
             AND s.store_id = md5(f.account_id || '-' || f.connector_id || '-' || f.store_key)
)
SELECT retailer, date_trunc('month', date_key)::DATE AS month, category,
       CAST(sum(sales_amount) AS DECIMAL(18,4)) AS total_amount, avg(CAST(sales_amount AS DOUBLE)) AS avg_amount,
       count(*) AS line_count, count(DISTINCT product_id) AS product_count,
       min(sales_amount) AS min_amount, max(sales_amount) AS max_amount
FROM widened GROUP BY ALL
