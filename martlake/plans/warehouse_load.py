"""Nightly load of all feeds into the stored source tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.cleaning import normalize_key
from martlake.operators.stored_table import CHANGE, INSERTED, PART, UPDATED, StoredTable
from martlake.plans import star
from martlake.plans.connectors import CONNECTORS, GROCERY, RETAIL, Connector
from martlake.plans.loading import sales_keys, sales_order
from martlake.session import work_path
from martlake.sources.readers import Tables

CUTOFF = dt.datetime(2024, 12, 1)
LOADED = "ingestion_timestamp"
LOADS_AT_ONCE = 3


@dataclass(frozen=True)
class Load:
    """How the rows of some feeds become one stored table.

    ``prepare`` names and normalizes a feed's columns; rows without one of
    ``keys`` are rejected; of equal keys the first in ``order`` stays.
    """

    name: str
    feeds: Sequence[str]
    prepare: Callable[[Tables, str, DataFrame], DataFrame]
    keys: Sequence[str]
    order: Sequence[Column]
    part: Callable[[], Column]


def _fact_load(name: str, c: Connector, feed: str, keys: Sequence[str], order: Sequence[Column], date: str) -> Load:
    def prepare(t: Tables, _: str, rows: DataFrame) -> DataFrame:
        return rows.withColumns({k: normalize_key(k) for k in (c.store_key, c.product_key)})

    return Load(name, [feed], prepare, keys, order, lambda: F.date_format(date, "yyyy-MM"))


def _master_load(name: str, feeds: dict[str, Connector], renames: str, key: str, label: str, columns: list[str]) -> Load:
    def prepare(t: Tables, feed: str, rows: DataFrame) -> DataFrame:
        c = feeds[feed]
        named = rows.withColumnsRenamed(getattr(c, renames)).withColumns(
            {"retailer": F.lit(c.retailer), key: normalize_key(getattr(c, renames).get(key, key))})
        return named.select(*(F.col(x) if x in named.columns else F.lit(None).cast("string").alias(x) for x in columns))

    order = [F.col("report_date").desc_nulls_last(), F.col(LOADED).desc(), F.col(label).asc_nulls_last()]
    return Load(name, list(feeds), prepare, ["retailer", *star.TENANT, key], order, lambda: F.col("retailer"))


def loads() -> list[Load]:
    found = []
    for name, c in (("retail", RETAIL), ("grocery", GROCERY)):
        found.append(_fact_load(f"load_{name}_sales", c, c.sales, sales_keys(c), sales_order(c), "end_date"))
        on_hand = [F.col(LOADED).desc(), F.col(c.on_hand_quantity).desc_nulls_last(), F.col(c.on_hand_amount).desc_nulls_last()]
        found.append(_fact_load(f"load_{name}_inventory", c, c.inventory,
                                [*star.TENANT, c.store_key, c.product_key, "report_date"], on_hand, "report_date"))
    found.append(_master_load("load_product_masters", {c.products: c for c in CONNECTORS}, "product_rename",
                              "product_key", "product_name", star.PRODUCT_MASTER_COLS))
    found.append(_master_load("load_store_masters", {c.stores: c for c in CONNECTORS}, "store_rename",
                              "store_key", "store_name", star.STORE_MASTER_COLS))
    return found


def run_load(t: Tables, load: Load, path: str, until: dt.datetime | None = None) -> dict:
    """Merge the rows that are new since the stored high-water marks.

    ``until`` leaves later rows for the next run.  Rows without a load time are
    read each time, which changes nothing after the first.  The marks cover
    rejected rows too, and are stored in the same step as the rows.
    """
    table = StoredTable(t.spark, path)
    before = table.state()
    frames = []
    for feed in load.feeds:
        rows, mark = t(feed), before.marks.get(feed)
        if mark:
            rows = rows.where((F.col(LOADED) > F.lit(mark)) | F.col(LOADED).isNull())
        if until:
            rows = rows.where(F.col(LOADED) < F.lit(until))
        frames.append(load.prepare(t, feed, rows).withColumn("_feed", F.lit(feed)))
    rows = reduce(DataFrame.unionByName, frames).withColumn(PART, load.part())
    valid = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in load.keys])
    # one row per feed; parts are months or connectors
    found = rows.groupBy("_feed").agg(
        F.count("*").alias("read"), F.count_if(~valid).alias("rejected"), F.max(LOADED).alias("mark"),
        F.collect_set(F.when(valid, F.col(PART))).alias("parts")).collect()
    marks = {r["_feed"]: r["mark"] for r in found}
    parts = sorted({p for r in found for p in r["parts"]})
    after = table.merge(rows.where(valid).drop("_feed"), parts, load.keys, load.order, marks)
    old, new = table.read(before), table.read(after)
    changed = table.read(after, parts) if parts else None
    counts = changed.agg(F.count_if(F.col(CHANGE) == INSERTED), F.count_if(F.col(CHANGE) == UPDATED)).first() if parts else (0, 0)
    return {"table_name": load.name, "rows_before": old.count() if old is not None else 0,
            "rows_read": sum(r["read"] for r in found), "rejected": sum(r["rejected"] for r in found),
            "inserted": counts[0], "updated": counts[1], "rows_after": new.count() if new is not None else 0,
            "high_water": max(after.marks.values(), default=None)}


REPORT = ("table_name string, rows_before bigint, rows_read bigint, rejected bigint, inserted bigint, updated bigint, "
          "rows_after bigint, high_water timestamp")


def load_warehouse(spark: SparkSession, base_dir: str, target_dir: str, until: dt.datetime | None = None) -> DataFrame:
    """Run every load into its table under ``target_dir``; one report row each.
    Each load has a table of its own, so some run side by side."""
    t = Tables(spark, base_dir)
    with ThreadPoolExecutor(LOADS_AT_ONCE) as pool:
        rows = list(pool.map(lambda load: run_load(t, load, f"{target_dir}/{load.name}", until), loads()))
    return spark.createDataFrame(rows, REPORT)


def incremental_warehouse_load(spark: SparkSession, base_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Load all rows up to ``cutoff``, then the rest as the nightly batch, and
    report what the batch inserted, updated and rejected."""
    target = work_path(spark, "warehouse", fresh=True)
    load_warehouse(spark, base_dir, target, cutoff)
    return load_warehouse(spark, base_dir, target)
