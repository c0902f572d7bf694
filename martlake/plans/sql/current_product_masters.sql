WITH rows AS (
  SELECT 'retail_connector' AS retailer, account_id, connector_id, report_date, ingestion_timestamp,
         NULLIF(UPPER(regexp_replace(replace(product_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS product_key,
         product_name, brand_key, brand, category_key, category, subcategory_key, subcategory, supplier_key,
         supplier_name, upc, pack_size, unit_of_measure, product_description, product_status
  FROM retail_product_master
  UNION ALL
  SELECT 'grocery_connector', account_id, connector_id, report_date, ingestion_timestamp,
         NULLIF(UPPER(regexp_replace(replace(item_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), ''),
         item_name, brand_key, brand, category_key, category, sub_category_key, sub_category, supplier_key,
         supplier_name, upc, pack_size, unit_of_measure, item_description, item_status
  FROM grocery_item_master
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY retailer, account_id, connector_id, product_key
      ORDER BY report_date DESC NULLS LAST, ingestion_timestamp DESC, product_name ASC NULLS LAST,
               brand_key NULLS LAST, brand NULLS LAST, category_key NULLS LAST, category NULLS LAST,
               subcategory_key NULLS LAST, subcategory NULLS LAST, supplier_key NULLS LAST, supplier_name NULLS LAST,
               upc NULLS LAST, pack_size NULLS LAST, unit_of_measure NULLS LAST, product_description NULLS LAST,
               product_status NULLS LAST) AS rn
  FROM rows WHERE account_id IS NOT NULL AND connector_id IS NOT NULL AND product_key IS NOT NULL
)
SELECT retailer, account_id, connector_id, product_key, report_date, ingestion_timestamp, product_name, brand_key, brand,
       category_key, category, subcategory_key, subcategory, supplier_key, supplier_name, upc, pack_size,
       unit_of_measure, product_description, product_status
FROM ranked WHERE rn = 1
