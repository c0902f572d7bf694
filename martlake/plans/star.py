"""From raw connector feeds to the harmonized star schema.

Layers: current source tables (deduplicated load logs), the cleaned and
conformed layer, hashed-key facts, hierarchy levels, flattened dimensions
with inferred members, and the widened analytics table.  Everything is one
lazy plan per output; shuffles happen at the dedupe windows, the member
aggregation and the (usually broadcast) dimension joins.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.cleaning import clean_by_type, clean_text, normalize_key
from martlake.functions.keys import dec, hash_id, packed_ids, ratio4, text_ids
from martlake.operators.dedupe import first_rows, first_values, latest_per_key, newest_first
from martlake.plans.connectors import CONNECTORS, GROCERY, RETAIL, Connector
from martlake.sources.readers import Tables
from martlake.sources.writers import publish

AS_OF = dt.date(2025, 1, 1)
TENANT = ["account_id", "connector_id"]
#: Order of rows in the files of stored facts.
CLUSTER = ["store_id", "product_id"]

SALES_SOURCE_COLS = ["begin_date", "report_date", "ingestion_timestamp", "upc"]
CLEAN_SALES_COLS = [
    "retailer", "account_id", "connector_id", "store_key", "product_key", "upc", "date_key", "begin_date",
    "report_date", "ingestion_timestamp", "sales_amount", "sales_quantity", "regular_amount", "regular_quantity",
    "promotional_amount", "promotional_quantity",
]
PRODUCT_MASTER_COLS = [
    "retailer", "account_id", "connector_id", "product_key", "report_date", "ingestion_timestamp", "product_name",
    "brand_key", "brand", "category_key", "category", "subcategory_key", "subcategory", "supplier_key",
    "supplier_name", "upc", "pack_size", "unit_of_measure", "product_description", "product_status",
]
STORE_MASTER_COLS = [
    "retailer", "account_id", "connector_id", "store_key", "report_date", "ingestion_timestamp", "chain_key",
    "chain", "store_name", "store_number", "store_type", "store_address", "store_city", "store_state", "store_zip",
    "store_country", "store_latitude", "store_longitude", "store_manager", "store_phone", "store_status",
    "district_key", "district", "region_key", "region",
]
def _null_dec():
    return F.lit(None).cast("decimal(18,4)")


def _not_null(*cols: str):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _rename(df: DataFrame, mapping: dict) -> DataFrame:
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns}) if mapping else df


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def date_window(col: str = "date_key", as_of: dt.date = AS_OF):
    """Valid business dates: before ``as_of`` and in a year later than ten
    years before it.  Literal bounds so the filter reaches the scan."""
    first = dt.date(as_of.year - 9, 1, 1)
    return (F.col(col) < F.lit(as_of)) & (F.col(col) >= F.lit(first))


# ---------------------------------------------------------------- source layer

def sales_feed_valid(t: Tables, c: Connector) -> DataFrame:
    """Raw sales with normalized keys, rows lacking tenant or key dropped."""
    df = t(c.sales).withColumns({c.store_key: normalize_key(c.store_key), c.product_key: normalize_key(c.product_key)})
    return df.where(_not_null(*TENANT, c.store_key, c.product_key, "end_date"))


def current_sales_from(df: DataFrame, c: Connector) -> DataFrame:
    """One current row per (tenant, store, product, end_date): latest
    report_date (NULL last), latest load, then larger amount and quantity."""
    keys = TENANT + [c.store_key, c.product_key, "end_date"]
    order = [
        F.col("report_date").desc_nulls_last(),
        F.col("ingestion_timestamp").desc(),
        F.col(c.sales_amount).desc_nulls_last(),
        F.col(c.sales_quantity).desc_nulls_last(),
    ]
    measures = [x for x in df.columns if x not in keys and x not in SALES_SOURCE_COLS]
    return latest_per_key(df, keys, order).select(*keys, *SALES_SOURCE_COLS, *measures)


def current_sales(t: Tables, c: Connector) -> DataFrame:
    return t.memo(("current_sales", c.retailer), lambda: current_sales_from(sales_feed_valid(t, c), c))


def inventory_feed_valid(t: Tables, c: Connector) -> DataFrame:
    df = t(c.inventory).withColumns(
        {c.store_key: normalize_key(c.store_key), c.product_key: normalize_key(c.product_key)})
    return df.where(_not_null(*TENANT, c.store_key, c.product_key, "report_date"))


def inventory_keys(c: Connector) -> list[str]:
    return TENANT + [c.store_key, c.product_key, "report_date"]


def inventory_order(c: Connector) -> list:
    return [
        F.col("ingestion_timestamp").desc(),
        F.col(c.on_hand_quantity).desc_nulls_last(),
        F.col(c.on_hand_amount).desc_nulls_last(),
    ]


def current_inventory_from(df: DataFrame, c: Connector) -> DataFrame:
    keys, order = inventory_keys(c), inventory_order(c)
    measures = [x for x in df.columns if x not in keys and x not in ("ingestion_timestamp", "upc")]
    return latest_per_key(df, keys, order).select(*keys, "ingestion_timestamp", "upc", *measures)


def current_inventory(t: Tables, c: Connector) -> DataFrame:
    return t.memo(("current_inventory", c.retailer),
                  lambda: current_inventory_from(inventory_feed_valid(t, c), c))


def product_master_rows(t: Tables, c: Connector) -> DataFrame:
    """All rows of a product master in the shared vocabulary, tagged."""
    df = _rename(t(c.products), c.product_rename)
    return df.withColumn("retailer", F.lit(c.retailer))


def store_master_rows(t: Tables, c: Connector) -> DataFrame:
    df = _rename(t(c.stores), c.store_rename)
    return df.withColumn("retailer", F.lit(c.retailer))


def current_masters(df: DataFrame, key: str, name: str) -> DataFrame:
    """Latest version per (retailer, tenant, key): type 1 master data."""
    df = df.withColumn(key, normalize_key(key)).where(_not_null(*TENANT, key))
    order = [F.col("report_date").desc_nulls_last(), F.col("ingestion_timestamp").desc(),
             F.col(name).asc_nulls_last()]
    return latest_per_key(df, ["retailer", *TENANT, key], order)


def current_products(t: Tables, connectors=CONNECTORS) -> DataFrame:
    rows = _union([product_master_rows(t, c) for c in connectors])
    return current_masters(rows, "product_key", "product_name").select(*PRODUCT_MASTER_COLS)


def current_stores(t: Tables, connectors=CONNECTORS) -> DataFrame:
    rows = _union([store_master_rows(t, c) for c in connectors])
    return current_masters(rows, "store_key", "store_name").select(*STORE_MASTER_COLS)


# --------------------------------------------------------------- cleaned layer

def clean_sales(t: Tables, connectors=CONNECTORS) -> DataFrame:
    """Current sales of every connector, cleaned by type and conformed."""
    frames = []
    for c in connectors:
        df = _rename(clean_by_type(current_sales(t, c)), c.sales_rename)
        df = df.withColumn("retailer", F.lit(c.retailer)).withColumn("date_key", F.col("end_date"))
        frames.append(df)
    out = _union(frames)
    return out.select(*[F.col(x) if x in out.columns else _null_dec().alias(x) for x in CLEAN_SALES_COLS])


def clean_inventory(t: Tables, connectors=CONNECTORS) -> DataFrame:
    frames = []
    for c in connectors:
        df = _rename(clean_by_type(current_inventory(t, c)), c.inventory_rename)
        frames.append(df.withColumn("retailer", F.lit(c.retailer)).withColumn("date_key", F.col("report_date")))
    out = _union(frames)
    for x in ("allocated_quantity", "available_quantity"):
        if x not in out.columns:
            out = out.withColumn(x, _null_dec())
    return out


# ----------------------------------------------------------------------- facts

def sales_fact(t: Tables, as_of: dt.date = AS_OF, connectors=CONNECTORS) -> DataFrame:
    df = clean_sales(t, connectors).where(date_window("date_key", as_of))
    return df.select(
        "retailer",
        hash_id("account_id", "connector_id", "store_key", "product_key", "date_key").alias("sales_id"),
        "account_id",
        "connector_id",
        hash_id("account_id", "connector_id", "store_key").alias("store_id"),
        hash_id("account_id", "connector_id", "product_key").alias("product_id"),
        "date_key",
        "sales_quantity",
        "sales_amount",
        ratio4("sales_amount", "sales_quantity").alias("avg_selling_price"),
        hash_id("account_id", "connector_id", "retailer").alias("retailer_id"),
    )


def inventory_fact(t: Tables, as_of: dt.date = AS_OF, connectors=CONNECTORS, keep_allocated: bool = False) -> DataFrame:
    df = clean_inventory(t, connectors).where(date_window("date_key", as_of))
    extra = ["allocated_quantity"] if keep_allocated else []
    return df.select(
        "retailer",
        hash_id("account_id", "connector_id", "store_key", "product_key", "date_key").alias("inventory_id"),
        "account_id",
        "connector_id",
        hash_id("account_id", "connector_id", "store_key").alias("store_id"),
        hash_id("account_id", "connector_id", "product_key").alias("product_id"),
        "date_key",
        "on_hand_quantity",
        "on_hand_amount",
        "on_order_quantity",
        "on_order_amount",
        ratio4("on_hand_amount", "on_hand_quantity").alias("avg_unit_cost"),
        ratio4("on_order_amount", "on_order_quantity").alias("avg_order_unit_cost"),
        dec(F.col("on_hand_quantity") + F.col("on_order_quantity")).alias("total_available_quantity"),
        dec(F.col("on_hand_amount") + F.col("on_order_amount")).alias("total_inventory_value"),
        hash_id("account_id", "connector_id", "retailer").alias("retailer_id"),
        *extra,
    )


def grocery_fact(t: Tables, as_of: dt.date = AS_OF) -> DataFrame:
    df = clean_sales(t, [GROCERY]).where(date_window("date_key", as_of))
    return df.select(
        hash_id("account_id", "connector_id", "store_key", "product_key", "date_key").alias("sales_id"),
        "account_id",
        "connector_id",
        hash_id("account_id", "connector_id", "store_key").alias("store_id"),
        hash_id("account_id", "connector_id", "product_key").alias("product_id"),
        "date_key",
        "sales_amount",
        "sales_quantity",
        "regular_amount",
        "regular_quantity",
        "promotional_amount",
        "promotional_quantity",
    )


# ------------------------------------------------------------------ hierarchy




def _clean_master(df: DataFrame, key: str) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if f.name in ("account_id", "connector_id", "retailer"):
            cols.append(F.col(f.name))
        elif f.name == key:
            cols.append(normalize_key(f.name).alias(f.name))
        elif f.dataType.simpleString() == "string":
            cols.append(clean_text(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols).where(_not_null(*TENANT))


def _levels(rows: DataFrame, specs: list[tuple[str, str, str, str | None]]) -> DataFrame:
    """specs: (level, key column, name column, parent key column).  All
    levels are unpivoted into one long frame so every name and parent is
    resolved by one window each, over (tenant, level, member)."""
    grp = ["retailer", *TENANT]
    items = F.array(*[F.struct(F.lit(level).alias("level"), F.col(key).alias("member_key"),
                               F.col(name).alias("member_name"),
                               (F.col(parent) if parent else F.lit(None).cast("string")).alias("parent_key"))
                      for level, key, name, parent in specs])
    long = rows.select(*grp, "report_date", "ingestion_timestamp", F.inline(items)).where(
        F.col("member_key").isNotNull())
    part = grp + ["level", "member_key"]
    out = first_values(long, part, ["member_name", "parent_key"], newest_first())
    return out.select(*grp, "level", "member_key", "member_name", "parent_key",
                      hash_id("account_id", "connector_id", "member_key").alias("member_id"))


def product_levels(t: Tables, connectors=CONNECTORS) -> DataFrame:
    rows = _clean_master(_union([product_master_rows(t, c) for c in connectors]), "product_key")
    return _levels(rows, [
        ("brand", "brand_key", "brand", None),
        ("category", "category_key", "category", None),
        ("subcategory", "subcategory_key", "subcategory", "category_key"),
        ("supplier", "supplier_key", "supplier_name", None),
    ])


def store_levels(t: Tables, connectors=CONNECTORS) -> DataFrame:
    rows = _clean_master(_union([store_master_rows(t, c) for c in connectors]), "store_key")
    return _levels(rows, [
        ("chain", "chain_key", "chain", None),
        ("district", "district_key", "district", "region_key"),
        ("region", "region_key", "region", None),
    ])


# ------------------------------------------------------------------ dimensions

def _recency():
    """A number that orders rows as (report_date, ingestion_timestamp) does, NULLs
    first.  Spark keeps the maximum of a number, unlike that of text or a struct,
    in a hash aggregate, so the feed is never sorted."""
    day = F.coalesce(F.unix_date("report_date"), F.lit(-10**9)).cast("decimal(10,0)")
    moment = F.coalesce(F.unix_micros("ingestion_timestamp"), F.lit(-4 * 10**17)).cast("decimal(18,0)")
    return (day * F.lit(10**18).cast("decimal(19,0)") + moment).cast("decimal(38,0)")


def fact_members(t: Tables, c: Connector, kind: str, key: str, with_upc: bool) -> DataFrame:
    """Distinct members that a sales or inventory feed names by ``key``, on request
    with the ``upc`` of their newest row.  Only members are shuffled: pairs of
    product and store would be nearly as many as rows."""
    df = sales_feed_valid(t, c) if kind == "sales" else inventory_feed_valid(t, c)
    name = c.product_key if key == "product_key" else c.store_key
    member = [F.lit(c.retailer).alias("retailer"), *TENANT, F.col(name).alias(key)]
    if not with_upc:
        return df.select(*member).distinct()
    newest = df.select(*member, "upc", _recency().alias("recency")).groupBy("retailer", *TENANT, key, "upc").agg(
        F.max("recency").alias("recency"))
    return newest.groupBy("retailer", *TENANT, key).agg(F.max(F.struct("recency", "upc")).getField("upc").alias("upc"))


def _members(t: Tables, masters: DataFrame, key: str, with_upc: bool, connectors) -> DataFrame:
    """The members of a master and those that only facts name, whose ``upc`` is
    that of their newest sale, or else of their newest stock count."""
    frames = [masters.withColumn("_priority", F.lit(1))]
    for c in connectors:
        for kind, prio in (("sales", 2), ("inventory", 3)):
            frames.append(fact_members(t, c, kind, key, with_upc).withColumn("_priority", F.lit(prio)))
    best = first_rows(_union(frames), ["retailer", *TENANT, key], [F.col("_priority")])
    return best.withColumn("is_inferred", F.col("_priority") > 1).drop("_priority")


def _attach(dim: DataFrame, levels: DataFrame, level: str, key: str, name: str) -> DataFrame:
    lv = levels.where(F.col("level") == level).select(
        "retailer", *TENANT, F.col("member_key").alias(key), F.col("member_name").alias(name))
    return dim.drop(name).join(lv, ["retailer", *TENANT, key], "left")


def product_members(t: Tables, connectors=CONNECTORS) -> DataFrame:
    """Every product member (master, sales or inventory) with cleaned
    attributes and hierarchy names."""
    members = _members(t, current_products(t, connectors), "product_key", True, connectors)
    strings = [f.name for f in members.schema.fields
               if f.dataType.simpleString() == "string" and f.name not in ("retailer", "account_id", "connector_id")]
    members = members.withColumns({c: clean_text(c) for c in strings})
    levels = product_levels(t, connectors)
    for level, key, name in [("brand", "brand_key", "brand"), ("category", "category_key", "category"),
                             ("subcategory", "subcategory_key", "subcategory"),
                             ("supplier", "supplier_key", "supplier_name")]:
        members = _attach(members, levels, level, key, name)
    return members.withColumn("product_id", hash_id("account_id", "connector_id", "product_key"))


PRODUCT_DIM_COLS = [
    "retailer", "account_id", "connector_id", "product_key", "product_id", "product_name", "upc", "brand_key",
    "brand", "category_key", "category", "subcategory_key", "subcategory", "supplier_key", "supplier_name",
    "product_status", "is_inferred",
]
STORE_DIM_COLS = [
    "retailer", "account_id", "connector_id", "store_key", "store_id", "store_name", "store_type", "store_city",
    "store_state", "store_zip", "store_latitude", "store_longitude", "store_status", "chain_key", "chain",
    "district_key", "district", "region_key", "region", "is_inferred",
]


def product_dim(t: Tables, connectors=CONNECTORS) -> DataFrame:
    return t.memo(("product_dim", tuple(c.retailer for c in connectors)),
                  lambda: product_members(t, connectors).select(*PRODUCT_DIM_COLS))


def store_members(t: Tables, connectors=CONNECTORS) -> DataFrame:
    members = _members(t, current_stores(t, connectors), "store_key", False, connectors)
    strings = [f.name for f in members.schema.fields
               if f.dataType.simpleString() == "string" and f.name not in ("retailer", "account_id", "connector_id")]
    members = members.withColumns({c: clean_text(c) for c in strings})
    levels = store_levels(t, connectors)
    for level, key, name in [("chain", "chain_key", "chain"), ("district", "district_key", "district"),
                             ("region", "region_key", "region")]:
        members = _attach(members, levels, level, key, name)
    return members.withColumn("store_id", hash_id("account_id", "connector_id", "store_key"))


def store_dim(t: Tables, connectors=CONNECTORS) -> DataFrame:
    return t.memo(("store_dim", tuple(c.retailer for c in connectors)),
                  lambda: store_members(t, connectors).select(*STORE_DIM_COLS))


def widen(fact: DataFrame, products: DataFrame, stores: DataFrame, extra: tuple = ()) -> DataFrame:
    """Fact rows with product and store attributes; orphans dropped.  The
    dimensions are far smaller than the fact, so adaptive execution
    broadcasts them when under the broadcast threshold and falls back to a
    skew-aware sort-merge join when not."""
    p = products.select("retailer", "product_id", "product_key", "product_name", "brand", "category",
                        "subcategory", "supplier_name", *extra)
    s = stores.select("retailer", "store_id", "store_key", "store_name", "chain", "district", "region")
    return text_ids(packed_ids(fact).join(packed_ids(p), ["retailer", "product_id"])
                    .join(packed_ids(s), ["retailer", "store_id"]))


WIDENED_COLS = [
    "retailer", "sales_id", "date_key", "sales_amount", "sales_quantity", "avg_selling_price", "product_id",
    "product_key", "product_name", "brand", "category", "subcategory", "supplier_name", "store_id", "store_key",
    "store_name", "chain", "district", "region",
]


WIDENED_INVENTORY_COLS = [
    "retailer", "inventory_id", "date_key", "on_hand_quantity", "on_hand_amount", "on_order_quantity",
    "on_order_amount", "avg_unit_cost", "avg_order_unit_cost", "total_available_quantity", "total_inventory_value",
    *WIDENED_COLS[WIDENED_COLS.index("product_id"):],
]


def widened(t: Tables, extra: tuple = ()) -> DataFrame:
    return widen(sales_fact(t), product_dim(t), store_dim(t), extra).select(*WIDENED_COLS, *extra)


def with_category(fact: DataFrame, t: Tables, extra: tuple = (), products: DataFrame | None = None) -> DataFrame:
    """Fact rows with the product category (NULL when no member matches)."""
    p = (products if products is not None else product_dim(t)).select("retailer", "product_id", "category", *extra)
    return fact.join(p, ["retailer", "product_id"], "left")


def with_region(fact: DataFrame, t: Tables, stores: DataFrame | None = None) -> DataFrame:
    s = (stores if stores is not None else store_dim(t)).select("retailer", "store_id", "region")
    return fact.join(s, ["retailer", "store_id"], "left")


# ---------------------------------------------------------------------- queries

def load_retail_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated source table of the retail sales feed."""
    return current_sales(Tables(spark, base_dir), RETAIL)


def load_grocery_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated source table of the grocery sales feed, promotional split kept."""
    return current_sales(Tables(spark, base_dir), GROCERY)


def load_retail_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_inventory(Tables(spark, base_dir), RETAIL)


def load_grocery_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_inventory(Tables(spark, base_dir), GROCERY)


def load_product_masters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current product master of both connectors in the product vocabulary."""
    return current_products(Tables(spark, base_dir))


def load_store_masters(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_stores(Tables(spark, base_dir))


def clean_conform_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_sales(Tables(spark, base_dir))


def harmonized_sales_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(sales_fact(Tables(spark, base_dir)), "harmonized_sales_fact", "date_key", CLUSTER)


def harmonized_inventory_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(inventory_fact(Tables(spark, base_dir)), "harmonized_inventory_fact", "date_key", CLUSTER)


def grocery_sales_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return grocery_fact(Tables(spark, base_dir))


def product_hierarchy_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_levels(Tables(spark, base_dir))


def store_hierarchy_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_levels(Tables(spark, base_dir))


def product_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(product_dim(Tables(spark, base_dir)), "product_dimension")


def store_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(store_dim(Tables(spark, base_dir)), "store_dimension")


def supplier_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct suppliers per connector; the alphabetically first non-blank
    name (case kept) of each supplier key."""
    from martlake.functions.cleaning import trim_text

    t = Tables(spark, base_dir)
    rows = _union([product_master_rows(t, c).select("retailer", "supplier_key", "supplier_name") for c in CONNECTORS])
    rows = rows.select("retailer", trim_text("supplier_key").alias("supplier_key"),
                       trim_text("supplier_name").alias("supplier_name"))
    return (rows.where(_not_null("supplier_key", "supplier_name"))
            .groupBy("retailer", "supplier_key").agg(F.min("supplier_name").alias("supplier_name"))
            .withColumn("loaded_at", F.current_timestamp()))


def widened_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(widened(Tables(spark, base_dir)), "widened_sales", "date_key", CLUSTER)


def widened_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock by day with product and store attributes, stored for reports."""
    t = Tables(spark, base_dir)
    rows = widen(inventory_fact(t), product_dim(t), store_dim(t)).select(*WIDENED_INVENTORY_COLS)
    return publish(rows, "widened_inventory", "date_key", CLUSTER)


def standardized_product_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    d = product_dim(Tables(spark, base_dir))
    return d.select(
        "retailer", "product_id",
        F.coalesce("brand", F.lit("Unknown Brand")).alias("standardized_brand"),
        F.coalesce("category", F.lit("Unknown Category")).alias("standardized_category"),
        F.coalesce("subcategory", F.lit("Unknown Subcategory")).alias("standardized_subcategory"),
        F.coalesce("supplier_name", F.lit("Unknown Supplier")).alias("standardized_supplier"),
    )


def standardized_store_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    d = store_members(Tables(spark, base_dir))
    return d.select(
        "retailer", "store_id",
        F.coalesce("chain", F.lit("Unknown Chain")).alias("standardized_chain"),
        F.coalesce("district", F.lit("Unknown District")).alias("standardized_district"),
        F.coalesce("region", F.lit("Unknown Region")).alias("standardized_region"),
        F.coalesce("store_type", F.lit("Unknown Type")).alias("standardized_store_type"),
        F.coalesce("store_state", F.lit("Unknown State")).alias("standardized_state"),
        F.coalesce("store_country", F.lit("Unknown Country")).alias("standardized_country"),
    )
