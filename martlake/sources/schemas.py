"""Declared schemas of the raw tables.  Feeds are always read with these,
never with an inferred schema, so a changed upstream type fails loudly."""

from __future__ import annotations

from pyspark.sql.types import StructType, _parse_datatype_string

_TENANT = "account_id string, connector_id string, ingestion_timestamp timestamp, report_date date"
_DEC = "decimal(18,4)"

DDL = {
    "retail_store_sales": f"{_TENANT}, store_key string, product_key string, upc string, begin_date date, "
    f"end_date date, sales_amount {_DEC}, sales_quantity {_DEC}",
    "grocery_location_sales": f"{_TENANT}, location_key string, item_key string, upc string, begin_date date, "
    f"end_date date, sales_dollars {_DEC}, sales_units {_DEC}, regular_sales_dollars {_DEC}, "
    f"regular_sales_units {_DEC}, promotional_sales_dollars {_DEC}, promotional_sales_units {_DEC}",
    "retail_store_inventory": f"{_TENANT}, store_key string, product_key string, upc string, "
    f"on_hand_quantity {_DEC}, on_hand_amount {_DEC}, on_order_quantity {_DEC}, on_order_amount {_DEC}",
    "grocery_location_inventory": f"{_TENANT}, location_key string, item_key string, upc string, "
    f"on_hand_units {_DEC}, on_hand_dollars {_DEC}, on_order_units {_DEC}, on_order_dollars {_DEC}, "
    f"allocated_units {_DEC}, available_units {_DEC}",
    "retail_product_master": f"{_TENANT}, product_key string, product_name string, brand_key string, brand string, "
    "category_key string, category string, subcategory_key string, subcategory string, supplier_key string, "
    "supplier_name string, upc string, pack_size string, unit_of_measure string, product_description string, "
    "product_status string",
    "grocery_item_master": f"{_TENANT}, item_key string, item_name string, brand_key string, brand string, "
    "category_key string, category string, sub_category_key string, sub_category string, supplier_key string, "
    "supplier_name string, upc string, pack_size string, unit_of_measure string, item_description string, "
    "item_status string",
    "retail_store_master": f"{_TENANT}, chain_key string, chain string, store_key string, store_name string, "
    "store_number string, store_type string, store_address string, store_city string, store_state string, "
    "store_zip string, store_country string, store_latitude decimal(9,6), store_longitude decimal(9,6), "
    "store_manager string, store_phone string, store_status string, district_key string, district string, "
    "region_key string, region string",
    "grocery_location_master": f"{_TENANT}, chain_key string, chain string, location_key string, "
    "location_name string, location_number string, location_type string, location_address string, "
    "location_city string, location_state string, location_zip string, location_country string, "
    "location_latitude decimal(9,6), location_longitude decimal(9,6), location_manager string, "
    "location_phone string, location_status string, district_key string, district string, region_key string, "
    "region string",
    "customer_profiles": "customer_id bigint, first_name string, last_name string, email string, phone string, "
    "address string, birth_date date, credit_card string, ssn string, customer_segment string, region string, "
    "customer_age int, annual_income double, purchase_frequency int, avg_basket_size double, "
    "days_since_last_purchase double, loyalty_score double, seasonal_factor double, is_online_shopper int, "
    "has_mobile_app int, is_loyalty_member int, email_opt_in int, weekend_shopper int, promo_responsive int, "
    "profile_date date, target_sales double, target_high_value int",
    "experiment_events": "event_id bigint, experiment_id string, event_type string, user_id string, "
    "variant string, event_time timestamp, received_at timestamp, features map<string,double>, "
    "prediction double, outcome double",
    "model_scores": "score_id bigint, model_name string, model_version string, batch_id bigint, "
    "scored_at timestamp, customer_id bigint, prediction int, probability double, label int",
    "monitor_alerts": "alert_id bigint, alert_time timestamp, model_name string, alert_type string, "
    "feature_name string, drift_type string, severity string, score double, threshold double, message string",
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
    "o_orderdate timestamp_ntz, o_orderpriority string",
}

FEEDS = [
    "retail_store_sales",
    "grocery_location_sales",
    "retail_store_inventory",
    "grocery_location_inventory",
    "retail_product_master",
    "grocery_item_master",
    "retail_store_master",
    "grocery_location_master",
]


def schema(name: str) -> StructType:
    return _parse_datatype_string(DDL[name])
