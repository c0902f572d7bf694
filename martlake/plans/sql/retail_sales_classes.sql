WITH keyed AS (
  SELECT account_id, connector_id,
         NULLIF(UPPER(regexp_replace(replace(store_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS store_key,
         NULLIF(UPPER(regexp_replace(replace(product_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS product_key,
         end_date, begin_date, report_date, ingestion_timestamp, upc, sales_amount, sales_quantity
  FROM retail_store_sales
), cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY account_id, connector_id, store_key, product_key, end_date
             ORDER BY report_date DESC NULLS LAST, ingestion_timestamp DESC, sales_amount DESC NULLS LAST,
                      sales_quantity DESC NULLS LAST, upc NULLS LAST, begin_date NULLS LAST) AS rn
    FROM keyed
    WHERE account_id IS NOT NULL AND connector_id IS NOT NULL AND store_key IS NOT NULL
      AND product_key IS NOT NULL AND end_date IS NOT NULL) WHERE rn = 1
)
SELECT account_id, connector_id, store_key, product_key, end_date,
       CASE WHEN sales_quantity > 0 THEN CAST(CAST(
              sign(CAST(sales_amount * 10000 AS HUGEINT))
              * ((2 * abs(CAST(sales_amount * 10000 AS HUGEINT)) * 10000 + CAST(sales_quantity * 10000 AS HUGEINT))
                 // (2 * CAST(sales_quantity * 10000 AS HUGEINT))) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4))
              AS DECIMAL(18,4))
            ELSE CAST(0 AS DECIMAL(18,4)) END AS unit_price,
       CASE WHEN sales_amount >= 1000 THEN 'High' WHEN sales_amount >= 100 THEN 'Medium' ELSE 'Low' END AS tier,
       CASE WHEN sales_amount IS NULL OR sales_quantity IS NULL THEN 'Missing'
            WHEN sales_amount < 0 OR sales_quantity < 0 THEN 'Invalid' ELSE 'Valid' END AS flag
FROM cur
