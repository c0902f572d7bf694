"""Incremental loads of the source layer: high-water loads, late-data
reloads with a lookback, file drops, type 2 product history and schema evolution."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlake.functions.cleaning import normalize_key
from martlake.operators import incremental
from martlake.operators.stored_table import PART, StoredTable
from martlake.plans import star
from martlake.plans.connectors import RETAIL, Connector
from martlake.session import work_path
from martlake.sources.readers import Tables, read_prefix


def sales_order(c: Connector):
    return [F.col("report_date").desc_nulls_last(), F.col("ingestion_timestamp").desc(),
            F.col(c.sales_amount).desc_nulls_last(), F.col(c.sales_quantity).desc_nulls_last()]


def sales_keys(c: Connector) -> list[str]:
    return ["account_id", "connector_id", c.store_key, c.product_key, "end_date"]


def incremental_sales_load(spark: SparkSession, base_dir: str, target_path: str, c: Connector = RETAIL,
                           until: dt.datetime | None = None) -> dict:
    """One run of the source sales load: read the feed with its declared
    schema, drop and count rows with a NULL tenant or key, keep rows newer
    than the target's high-water ingestion time (and, for replays, not after
    ``until``), and merge them into the target by key.  A stopped run
    resumes from the stored high-water mark."""
    t = Tables(spark, base_dir)
    hw = incremental.high_water(spark, target_path, "ingestion_timestamp")
    raw = incremental.new_since_high_water(t(c.sales), hw, "ingestion_timestamp")
    if until is not None:
        raw = raw.where(F.col("ingestion_timestamp") < F.lit(until))
    keyed = raw.withColumns({c.store_key: normalize_key(c.store_key), c.product_key: normalize_key(c.product_key)})
    ok = keyed.where(F.col("account_id").isNotNull() & F.col("connector_id").isNotNull()
                     & F.col(c.store_key).isNotNull() & F.col(c.product_key).isNotNull()
                     & F.col("end_date").isNotNull())
    counts = keyed.agg(F.count(F.lit(1)).alias("read"), F.count_if(
        F.col("account_id").isNull() | F.col("connector_id").isNull() | F.col(c.store_key).isNull()
        | F.col(c.product_key).isNull() | F.col("end_date").isNull()).alias("dropped")).first()
    batch = star.current_sales_from(ok, c).withColumn("end_month", F.date_format("end_date", "yyyy-MM"))
    incremental.merge_latest(spark, target_path, batch, sales_keys(c), sales_order(c), "end_month",
                             target_path.rstrip("/") + "_staging")
    return {"high_water": hw, "read": counts["read"], "dropped": counts["dropped"]}


def read_loaded(spark: SparkSession, target_path: str) -> DataFrame:
    return spark.read.parquet(target_path).drop("end_month")


def reload_with_lookback(spark: SparkSession, base_dir: str, cut: dt.datetime = dt.datetime(2024, 7, 1),
                         lookback_days: int = 3) -> DataFrame:
    """Target loaded from rows ingested before ``cut``; then rows dated from
    the target's newest end date minus ``lookback_days`` (inclusive) are
    re-read, deduplicated and merged: batch rows replace target rows of the
    same key.  Late rows dated before the bound are missed by design."""
    t = Tables(spark, base_dir)
    c = RETAIL
    valid = star.sales_feed_valid(t, c)
    target = star.current_sales_from(valid.where(F.col("ingestion_timestamp") < F.lit(cut)), c)
    newest = target.agg(F.max("end_date")).first()[0]
    bound = newest - dt.timedelta(days=lookback_days)
    batch = star.current_sales_from(incremental.new_with_lookback(valid, bound, "end_date"), c)
    merged = incremental.merge_upsert(target, batch, sales_keys(c))
    return merged.select("account_id", "connector_id", "store_key", "product_key", "end_date", "report_date",
                         "ingestion_timestamp", "sales_amount", "sales_quantity")


TRACKED = ["product_name", "brand_key", "category_key", "subcategory_key", "supplier_key", "upc", "pack_size",
           "unit_of_measure", "product_status"]


PRODUCT = ["account_id", "connector_id", "product_key"]
#: Parts of the stored history; a load rewrites those that hold its products.
HISTORY_PARTS = 16


def load_product_history(spark: SparkSession, base_dir: str, path: str, until: dt.datetime | None = None) -> None:
    """Bring the stored type 2 history of the retail product master up to date:
    rows newer than its high-water mark open new versions and close earlier ones.

    Rows without a load time count as the newest and are read each time.  A run
    that stops changes nothing; a repeated one adds nothing.  ``until`` leaves
    later rows for the next run.
    """
    table, feed = StoredTable(spark, path), "retail_product_master"
    before = table.state()
    rows = Tables(spark, base_dir)(feed)
    if feed in before.marks:
        rows = rows.where((F.col("ingestion_timestamp") > F.lit(before.marks[feed])) | F.col("ingestion_timestamp").isNull())
    if until:
        rows = rows.where(F.col("ingestion_timestamp") < F.lit(until))
    rows = rows.withColumn("product_key", normalize_key("product_key")).where(
        "account_id IS NOT NULL AND connector_id IS NOT NULL AND product_key IS NOT NULL")
    part = F.pmod(F.xxhash64(*PRODUCT), F.lit(HISTORY_PARTS)).cast("string")
    rows = rows.select(*PRODUCT, "ingestion_timestamp", "report_date", *TRACKED, part.alias(PART))
    found = rows.agg(F.collect_set(PART).alias("parts"), F.max("ingestion_timestamp").alias("mark")).first()
    if not found["parts"]:
        return
    old = table.read(before, found["parts"])
    if old is not None:
        rows = old.select(*rows.columns).unionByName(rows)
    order = [F.col(c).asc_nulls_last() for c in ("ingestion_timestamp", "report_date", *TRACKED)]
    starts = incremental.version_starts(rows, PRODUCT, order, TRACKED)
    table.replace(before, incremental.with_validity(starts, PRODUCT, order, "ingestion_timestamp"), found["parts"],
                  {feed: found["mark"]})


def read_product_history(spark: SparkSession, path: str) -> DataFrame:
    versions = StoredTable(spark, path).read()
    if versions is None:
        return spark.createDataFrame([], HISTORY)
    return incremental.ever_valid(versions, "ingestion_timestamp").select(
        *PRODUCT, F.col("ingestion_timestamp").alias("valid_from"), "valid_to", "is_current", *TRACKED)


HISTORY = ", ".join([*(f"{c} string" for c in PRODUCT), "valid_from timestamp", "valid_to timestamp", "is_current boolean",
                     *(f"{c} string" for c in TRACKED)])


def product_history(spark: SparkSession, base_dir: str, cutoff: dt.datetime = dt.datetime(2024, 12, 1)) -> DataFrame:
    """Type 2 history of the retail product master, stored up to ``cutoff`` and
    then brought up to date as a nightly load would."""
    path = work_path(spark, "product_history", fresh=True)
    load_product_history(spark, base_dir, path, cutoff)
    load_product_history(spark, base_dir, path)
    return read_product_history(spark, path)


def load_file_drops(spark: SparkSession, root: str, declared: StructType) -> DataFrame:
    """All CSV, JSON and Parquet files in the month folders (``.../2024-05/`` or
    ``.../month=2024-05/``) under ``root`` as one table of the ``declared`` types,
    with ``source_format`` and ``source_month``, NULL in other folders."""
    frames = [read_prefix(spark, root, fmt, declared).withColumn("source_format", F.lit(fmt))
              for fmt in ("csv", "json", "parquet")]
    month = F.regexp_extract("source_file", r"[/=](\d{4}-\d{2})/[^/]*$", 1)
    return reduce(DataFrame.unionByName, frames).withColumn(
        "source_month", F.when(month != "", F.concat(month, F.lit("-01")).cast("date"))).drop("source_file")


def evolve_feed_schema(spark: SparkSession, base_dir: str, mode: str = "sync_all_columns") -> DataFrame:
    """The current retail sales table aligned with the columns of the raw
    feed as found in its file (new columns added as NULL, dropped ones
    removed, or a failure in ``fail`` mode)."""
    t = Tables(spark, base_dir)
    target = star.current_sales(t, RETAIL)
    incoming = spark.read.parquet(t.path("retail_store_sales"))
    return incremental.sync_schema(target, incoming, mode)


def load_retail_sales_incrementally(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the incremental load into a fresh target and return the table."""
    target = work_path(spark, "source_retail_sales", fresh=True)
    incremental_sales_load(spark, base_dir, target)
    return read_loaded(spark, target)
