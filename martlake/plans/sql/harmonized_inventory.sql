WITH rk AS (
  SELECT account_id, connector_id,
         NULLIF(UPPER(regexp_replace(replace(store_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS store_key,
         NULLIF(UPPER(regexp_replace(replace(product_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS product_key,
         report_date, ingestion_timestamp, upc, on_hand_quantity, on_hand_amount, on_order_quantity, on_order_amount
  FROM retail_store_inventory
), rc AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY account_id, connector_id, store_key, product_key, report_date
      ORDER BY ingestion_timestamp DESC, on_hand_quantity DESC NULLS LAST, on_hand_amount DESC NULLS LAST,
               upc NULLS LAST, on_order_quantity NULLS LAST, on_order_amount NULLS LAST) AS rn
    FROM rk WHERE account_id IS NOT NULL AND connector_id IS NOT NULL AND store_key IS NOT NULL
              AND product_key IS NOT NULL AND report_date IS NOT NULL) WHERE rn = 1
), gk AS (
  SELECT account_id, connector_id,
         NULLIF(UPPER(regexp_replace(replace(location_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS store_key,
         NULLIF(UPPER(regexp_replace(replace(item_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS product_key,
         report_date, ingestion_timestamp, upc, on_hand_units AS on_hand_quantity, on_hand_dollars AS on_hand_amount,
         on_order_units AS on_order_quantity, on_order_dollars AS on_order_amount, allocated_units, available_units
  FROM grocery_location_inventory
), gc AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY account_id, connector_id, store_key, product_key, report_date
      ORDER BY ingestion_timestamp DESC, on_hand_quantity DESC NULLS LAST, on_hand_amount DESC NULLS LAST,
               upc NULLS LAST, on_order_quantity NULLS LAST, on_order_amount NULLS LAST,
               allocated_units NULLS LAST, available_units NULLS LAST) AS rn
    FROM gk WHERE account_id IS NOT NULL AND connector_id IS NOT NULL AND store_key IS NOT NULL
              AND product_key IS NOT NULL AND report_date IS NOT NULL) WHERE rn = 1
), clean AS (
  SELECT 'retail_connector' AS retailer, account_id, CAST(connector_id AS VARCHAR) AS connector_id,
         UPPER(NULLIF(regexp_replace(replace(store_key, chr(26), ' '), '^\s+|\s+$', '', 'g'), '')) AS store_key,
         UPPER(NULLIF(regexp_replace(replace(product_key, chr(26), ' '), '^\s+|\s+$', '', 'g'), '')) AS product_key,
         report_date AS date_key, coalesce(on_hand_quantity, 0) AS on_hand_quantity,
         coalesce(on_hand_amount, 0) AS on_hand_amount, coalesce(on_order_quantity, 0) AS on_order_quantity,
         coalesce(on_order_amount, 0) AS on_order_amount
  FROM rc
  UNION ALL
  SELECT 'grocery_connector', account_id, CAST(connector_id AS VARCHAR),
         UPPER(NULLIF(regexp_replace(replace(store_key, chr(26), ' '), '^\s+|\s+$', '', 'g'), '')),
         UPPER(NULLIF(regexp_replace(replace(product_key, chr(26), ' '), '^\s+|\s+$', '', 'g'), '')),
         report_date, coalesce(on_hand_quantity, 0), coalesce(on_hand_amount, 0), coalesce(on_order_quantity, 0),
         coalesce(on_order_amount, 0)
  FROM gc
), scaled AS (
  SELECT *, CAST(on_hand_amount * 10000 AS HUGEINT) AS ha, CAST(on_hand_quantity * 10000 AS HUGEINT) AS hq,
         CAST(on_order_amount * 10000 AS HUGEINT) AS oa, CAST(on_order_quantity * 10000 AS HUGEINT) AS oq
  FROM clean WHERE date_key < DATE '2025-01-01' AND year(date_key) > 2015
)
SELECT retailer,
       md5(coalesce(account_id, '_null_') || '-' || coalesce(connector_id, '_null_') || '-' || coalesce(store_key, '_null_')
           || '-' || coalesce(product_key, '_null_') || '-' || coalesce(CAST(date_key AS VARCHAR), '_null_')) AS inventory_id,
       account_id, connector_id,
       md5(coalesce(account_id, '_null_') || '-' || coalesce(connector_id, '_null_') || '-' || coalesce(store_key, '_null_')) AS store_id,
       md5(coalesce(account_id, '_null_') || '-' || coalesce(connector_id, '_null_') || '-' || coalesce(product_key, '_null_')) AS product_id,
       date_key, on_hand_quantity, on_hand_amount, on_order_quantity, on_order_amount,
       CASE WHEN hq <> 0 THEN CAST(CAST(sign(ha) * sign(hq) * ((2 * abs(ha) * 10000 + abs(hq)) // (2 * abs(hq)))
                                       AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(18,4)) END AS avg_unit_cost,
       CASE WHEN oq <> 0 THEN CAST(CAST(sign(oa) * sign(oq) * ((2 * abs(oa) * 10000 + abs(oq)) // (2 * abs(oq)))
                                       AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(18,4)) END AS avg_order_unit_cost,
       CAST(on_hand_quantity + on_order_quantity AS DECIMAL(18,4)) AS total_available_quantity,
       CAST(on_hand_amount + on_order_amount AS DECIMAL(18,4)) AS total_inventory_value,
       md5(coalesce(account_id, '_null_') || '-' || coalesce(connector_id, '_null_') || '-' || retailer) AS retailer_id
FROM scaled
