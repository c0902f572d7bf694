WITH keyed AS (
  SELECT account_id, connector_id,
         NULLIF(UPPER(regexp_replace(replace(store_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS store_key,
         NULLIF(UPPER(regexp_replace(replace(product_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS product_key,
         end_date, begin_date, report_date, ingestion_timestamp, upc, sales_amount, sales_quantity
  FROM retail_store_sales
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY account_id, connector_id, store_key, product_key, end_date
           ORDER BY report_date DESC NULLS LAST, ingestion_timestamp DESC, sales_amount DESC NULLS LAST,
                    sales_quantity DESC NULLS LAST, upc NULLS LAST, begin_date NULLS LAST) AS rn
  FROM keyed
  WHERE account_id IS NOT NULL AND connector_id IS NOT NULL AND store_key IS NOT NULL
    AND product_key IS NOT NULL AND end_date IS NOT NULL
)
SELECT account_id, connector_id, store_key, product_key, end_date, begin_date, report_date, ingestion_timestamp,
       upc, sales_amount, sales_quantity
FROM ranked WHERE rn = 1
