"""Connector descriptions.  A connector is a set of four feeds plus the
renaming that maps its vocabulary onto the shared (retail) one, so adding a
third source is a new ``Connector`` value, not new code."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Connector:
    retailer: str
    sales: str
    inventory: str
    products: str
    stores: str
    store_key: str
    product_key: str
    sales_amount: str
    sales_quantity: str
    on_hand_quantity: str
    on_hand_amount: str
    product_name: str
    store_name: str
    sales_rename: dict = field(default_factory=dict)
    inventory_rename: dict = field(default_factory=dict)
    product_rename: dict = field(default_factory=dict)
    store_rename: dict = field(default_factory=dict)


RETAIL = Connector(
    retailer="retail_connector",
    sales="retail_store_sales",
    inventory="retail_store_inventory",
    products="retail_product_master",
    stores="retail_store_master",
    store_key="store_key",
    product_key="product_key",
    sales_amount="sales_amount",
    sales_quantity="sales_quantity",
    on_hand_quantity="on_hand_quantity",
    on_hand_amount="on_hand_amount",
    product_name="product_name",
    store_name="store_name",
)

_LOCATION_COLS = ["key", "name", "number", "type", "address", "city", "state", "zip", "country", "latitude",
                  "longitude", "manager", "phone", "status"]

GROCERY = Connector(
    retailer="grocery_connector",
    sales="grocery_location_sales",
    inventory="grocery_location_inventory",
    products="grocery_item_master",
    stores="grocery_location_master",
    store_key="location_key",
    product_key="item_key",
    sales_amount="sales_dollars",
    sales_quantity="sales_units",
    on_hand_quantity="on_hand_units",
    on_hand_amount="on_hand_dollars",
    product_name="item_name",
    store_name="location_name",
    sales_rename={
        "location_key": "store_key",
        "item_key": "product_key",
        "sales_dollars": "sales_amount",
        "sales_units": "sales_quantity",
        "regular_sales_dollars": "regular_amount",
        "regular_sales_units": "regular_quantity",
        "promotional_sales_dollars": "promotional_amount",
        "promotional_sales_units": "promotional_quantity",
    },
    inventory_rename={
        "location_key": "store_key",
        "item_key": "product_key",
        "on_hand_units": "on_hand_quantity",
        "on_hand_dollars": "on_hand_amount",
        "on_order_units": "on_order_quantity",
        "on_order_dollars": "on_order_amount",
        "allocated_units": "allocated_quantity",
        "available_units": "available_quantity",
    },
    product_rename={
        "item_key": "product_key",
        "item_name": "product_name",
        "sub_category_key": "subcategory_key",
        "sub_category": "subcategory",
        "item_description": "product_description",
        "item_status": "product_status",
    },
    store_rename={f"location_{c}": f"store_{c}" for c in _LOCATION_COLS},
)

CONNECTORS = (RETAIL, GROCERY)
