WITH keyed AS (
  SELECT account_id, connector_id,
         NULLIF(UPPER(regexp_replace(replace(location_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS location_key,
         NULLIF(UPPER(regexp_replace(replace(item_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS item_key,
         report_date, ingestion_timestamp, upc, on_hand_units, on_hand_dollars, on_order_units, on_order_dollars,
         allocated_units, available_units
  FROM grocery_location_inventory
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY account_id, connector_id, location_key, item_key, report_date
           ORDER BY ingestion_timestamp DESC, on_hand_units DESC NULLS LAST, on_hand_dollars DESC NULLS LAST,
                    upc NULLS LAST, on_order_units NULLS LAST, on_order_dollars NULLS LAST,
                    allocated_units NULLS LAST, available_units NULLS LAST) AS rn
  FROM keyed
  WHERE account_id IS NOT NULL AND connector_id IS NOT NULL AND location_key IS NOT NULL
    AND item_key IS NOT NULL AND report_date IS NOT NULL
)
SELECT account_id, connector_id, location_key, item_key, report_date, ingestion_timestamp, upc, on_hand_units,
       on_hand_dollars, on_order_units, on_order_dollars, allocated_units, available_units
FROM ranked WHERE rn = 1
