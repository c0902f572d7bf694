"""Stockouts, file drops, the stored product history and balanced table writes."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from martlake.operators import incremental
from martlake.plans import loading, star, stock
from martlake.plans.connectors import CONNECTORS
from martlake.sources.readers import Tables
from martlake.sources.schemas import schema


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_history_loaded_in_pieces_equals_the_whole(spark, sf001, scratch):
    for until in (dt.datetime(2023, 6, 1), dt.datetime(2024, 3, 1), None, None):
        loading.load_product_history(spark, sf001, scratch, until)
    got = loading.read_product_history(spark, scratch)
    rows = Tables(spark, sf001)("retail_product_master").withColumn("product_key", star.normalize_key("product_key")).where(
        "account_id IS NOT NULL AND connector_id IS NOT NULL AND product_key IS NOT NULL")
    order = [F.col(c).asc_nulls_last() for c in ("ingestion_timestamp", "report_date", *loading.TRACKED)]
    whole = incremental.scd2_history(rows, loading.PRODUCT, order, loading.TRACKED, "ingestion_timestamp")
    assert got.count() > got.where("is_current").count() > 0
    assert same_rows(got, whole.select(*got.columns))


def test_stockouts_follow_each_time_line(spark, sf001):
    t, end = Tables(spark, sf001), dt.date(2025, 1, 1)
    counts, sales, want = defaultdict(dict), defaultdict(list), set()
    for c in CONNECTORS:
        key = [*star.TENANT, c.store_key, c.product_key]
        for r in star.current_inventory(t, c).select(*key, "report_date", c.on_hand_quantity).collect():
            if r[5] is not None and r[4] < end:
                counts[(c.retailer, *r[:4])][r[4]] = r[5]
        for r in star.current_sales(t, c).select(*key, "end_date", c.sales_quantity).collect():
            sales[(c.retailer, *r[:4])].append((r[4], r[5] or 0))
    for item, line in counts.items():
        since = None
        for day in [*sorted(line), end]:
            if day < end and line[day] <= 0:
                since, n = (day, 1) if since is None else (since, n + 1)
            elif since is not None:
                sold = sum((q for d, q in sales[item] if since <= d < day), Decimal(0))
                want.add((*item, since, day if day < end else None, (day - since).days, n, sold))
                since = None
    got = stock.stockout_periods(spark, sf001).collect()
    assert len(got) == len(want) > 0 and set(map(tuple, got)) == want


def test_widened_inventory_keeps_the_fact(spark, sf001):
    wide, fact = star.widened_inventory(spark, sf001), star.harmonized_inventory_fact(spark, sf001)
    assert wide.columns == star.WIDENED_INVENTORY_COLS
    kept = fact.join(wide.select("retailer", "inventory_id"), ["retailer", "inventory_id"], "left_semi")
    own = [c for c in star.WIDENED_INVENTORY_COLS if c in fact.columns]
    assert wide.count() > 0 and same_rows(wide.select(*own), kept.select(*own))
