WITH keyed AS (
  SELECT account_id, connector_id,
         NULLIF(UPPER(regexp_replace(replace(location_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS location_key,
         NULLIF(UPPER(regexp_replace(replace(item_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS item_key,
         end_date, begin_date, report_date, ingestion_timestamp, upc, sales_dollars, sales_units,
         regular_sales_dollars, regular_sales_units, promotional_sales_dollars, promotional_sales_units
  FROM grocery_location_sales
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY account_id, connector_id, location_key, item_key, end_date
           ORDER BY report_date DESC NULLS LAST, ingestion_timestamp DESC, sales_dollars DESC NULLS LAST,
                    sales_units DESC NULLS LAST, upc NULLS LAST, begin_date NULLS LAST,
                    regular_sales_dollars NULLS LAST, regular_sales_units NULLS LAST,
                    promotional_sales_dollars NULLS LAST, promotional_sales_units NULLS LAST) AS rn
  FROM keyed
  WHERE account_id IS NOT NULL AND connector_id IS NOT NULL AND location_key IS NOT NULL
    AND item_key IS NOT NULL AND end_date IS NOT NULL
)
SELECT account_id, connector_id, location_key, item_key, end_date, begin_date, report_date, ingestion_timestamp,
       upc, sales_dollars, sales_units, regular_sales_dollars, regular_sales_units, promotional_sales_dollars,
       promotional_sales_units
FROM ranked WHERE rn = 1
