WITH rows AS (
  SELECT 'retail_connector' AS retailer, account_id, connector_id, report_date, ingestion_timestamp,
         NULLIF(UPPER(regexp_replace(replace(store_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), '') AS store_key,
         chain_key, chain, store_name, store_number, store_type, store_address, store_city, store_state, store_zip, store_country, store_latitude, store_longitude, store_manager, store_phone, store_status, district_key, district, region_key, region
  FROM retail_store_master
  UNION ALL
  SELECT 'grocery_connector', account_id, connector_id, report_date, ingestion_timestamp,
         NULLIF(UPPER(regexp_replace(replace(location_key, chr(26), ' '), '^[ \t]+|[ \t]+$', '', 'g')), ''),
         chain_key, chain, location_name, location_number, location_type, location_address, location_city, location_state, location_zip, location_country, location_latitude, location_longitude, location_manager, location_phone, location_status, district_key, district, region_key, region
  FROM grocery_location_master
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY retailer, account_id, connector_id, store_key
      ORDER BY report_date DESC NULLS LAST, ingestion_timestamp DESC, store_name ASC NULLS LAST, chain_key NULLS LAST, chain NULLS LAST, store_number NULLS LAST, store_type NULLS LAST, store_address NULLS LAST, store_city NULLS LAST, store_state NULLS LAST, store_zip NULLS LAST, store_country NULLS LAST, store_latitude NULLS LAST, store_longitude NULLS LAST, store_manager NULLS LAST, store_phone NULLS LAST, store_status NULLS LAST, district_key NULLS LAST, district NULLS LAST, region_key NULLS LAST, region NULLS LAST) AS rn
  FROM rows WHERE account_id IS NOT NULL AND connector_id IS NOT NULL AND store_key IS NOT NULL
)
SELECT retailer, account_id, connector_id, store_key, report_date, ingestion_timestamp, chain_key, chain, store_name, store_number, store_type, store_address, store_city, store_state, store_zip, store_country, store_latitude, store_longitude, store_manager, store_phone, store_status, district_key, district, region_key, region
FROM ranked WHERE rn = 1
