WITH keyed AS (
  SELECT account_id, connector_id,
         NULLIF(UPPER(regexp_replace(replace(store_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS store_key,
         NULLIF(UPPER(regexp_replace(replace(product_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS product_key,
         report_date, ingestion_timestamp, upc, on_hand_quantity, on_hand_amount, on_order_quantity, on_order_amount
  FROM retail_store_inventory
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY account_id, connector_id, store_key, product_key, report_date
           ORDER BY ingestion_timestamp DESC, on_hand_quantity DESC NULLS LAST, on_hand_amount DESC NULLS LAST,
                    upc NULLS LAST, on_order_quantity NULLS LAST, on_order_amount NULLS LAST) AS rn
  FROM keyed
  WHERE account_id IS NOT NULL AND connector_id IS NOT NULL AND store_key IS NOT NULL
    AND product_key IS NOT NULL AND report_date IS NOT NULL
)
SELECT account_id, connector_id, store_key, product_key, report_date, ingestion_timestamp, upc,
       on_hand_quantity, on_hand_amount, on_order_quantity, on_order_amount
FROM ranked WHERE rn = 1
