"""Stored loads, master data as of the day of a sale, restated months and attribute codes."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martlake.operators.stored_table import StoredTable
from martlake.plans import encoding, history, star, warehouse_load
from martlake.sources.readers import Tables


def test_loads_in_pieces_with_a_stop_and_a_replay_equal_the_full_load(spark, sf001, scratch):
    report = {}
    for until in (dt.datetime(2023, 9, 1), dt.datetime(2024, 12, 1), None, None):
        for row in warehouse_load.load_warehouse(spark, sf001, scratch, until).collect():
            before = report.get(row["table_name"])
            assert row["rows_before"] == (before["rows_after"] if before else 0)
            assert row["rows_after"] == row["rows_before"] + row["inserted"]
            report[row["table_name"]] = row
            # what a job leaves that stopped before its list of folders was complete
            versions = f"{scratch}/{row['table_name']}/versions"
            os.makedirs(f"{versions}/{max(map(int, os.listdir(versions))) + 1}")
    assert all(row["inserted"] == row["updated"] == 0 for row in report.values())
    for load in warehouse_load.loads():
        full = getattr(star, load.name)(spark, sf001)
        stored = StoredTable(spark, f"{scratch}/{load.name}").read().select(*full.columns)
        assert stored.exceptAll(full).isEmpty() and full.exceptAll(stored).isEmpty()


def test_sales_take_the_newest_master_row_of_their_day(spark, sf001):
    got = history.sales_as_was(spark, sf001).collect()
    fact = star.harmonized_sales_fact(spark, sf001)
    assert len(got) == fact.count()
    versions = {}
    names = [*history.ATTRIBUTES]
    t = Tables(spark, sf001)
    for c in star.CONNECTORS:
        rows = star.product_master_rows(t, c).withColumn("product_key", star.normalize_key("product_key")).where(
            "product_key IS NOT NULL AND account_id IS NOT NULL AND connector_id IS NOT NULL")
        for r in rows.withColumn("id", star.hash_id("account_id", "connector_id", "product_key")).collect():
            order = (-r["ingestion_timestamp"].timestamp(), -(r["report_date"] or dt.date.min).toordinal(),
                     *((r[n] is None, r[n] or "") for n in names))
            versions.setdefault((c.retailer, r["id"]), []).append((order, r))
    for sale in got:
        limit = dt.datetime.combine(sale["date_key"] + dt.timedelta(days=1), dt.time())
        known = [v for v in versions.get((sale["retailer"], sale["product_id"]), []) if v[1]["ingestion_timestamp"] < limit]
        newest = min(known, key=lambda v: v[0])[1] if known else None
        assert [sale["known_at"], *(sale[n] for n in names)] == (
            [newest["ingestion_timestamp"], *(newest[n] for n in names)] if newest else [None] * (1 + len(names)))


@pytest.mark.parametrize("month", [dt.date(2023, 3, 1), dt.date(2024, 2, 1)])
def test_closed_months_hold_what_was_loaded_in_time(spark, sf001, scratch, month):
    got = {r["retailer"]: r for r in history.restated_sales(spark, sf001).where(F.col("month") == month).collect()}
    close = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=4)
    t = Tables(spark, sf001)
    for c in star.CONNECTORS:
        t(c.sales).where(F.col("ingestion_timestamp") < F.lit(dt.datetime.combine(close, dt.time()))).write.parquet(
            f"{scratch}/{c.sales}.parquet")

    def sales(folder):
        rows = star.harmonized_sales_fact(spark, folder).where(F.trunc("date_key", "month") == month).collect()
        return {(r["retailer"], r["sales_id"]): (r["sales_amount"], r["sales_quantity"]) for r in rows}

    closed, final = sales(scratch), sales(sf001)
    for retailer, row in got.items():
        then = {k: v for k, v in closed.items() if k[0] == retailer}
        now = {k: v for k, v in final.items() if k[0] == retailer}
        assert (row["closed_amount"], row["closed_quantity"]) == tuple(map(sum, zip(*then.values())))
        assert (row["final_amount"], row["final_quantity"]) == tuple(map(sum, zip(*now.values())))
        assert row["restated_amount"] == row["final_amount"] - row["closed_amount"]
        assert row["late_rows"] == len(now.keys() - then.keys())
        assert row["corrected_rows"] == sum(then[k] != now[k] for k in then.keys() & now.keys())


def test_attribute_codes_match_a_plain_encoding(spark):
    colours = ["red", " RED", None, "blue", "blue\x1a", "", "green"]
    rows = [(i, colours[i % 7], f"s{i * 7 % 31:02d}" if i % 5 else None, None) for i in range(200)]
    got = encoding.encode_attributes(spark.createDataFrame(rows, "id int, colour string, size string, empty string"), ["id"],
                                     ["colour", "size", "empty"]).collect()
    want = {(i, "empty_Unknown"): 1 for i in range(200)}
    for at, name in ((1, "colour"), (2, "size")):
        clean = [(r[at] or "").replace("\x1a", " ").strip().upper() for r in rows]
        counts = Counter(v for v in clean if v)
        common = min(counts, key=lambda v: (-counts[v], v))
        values = sorted(counts)
        for i, v in enumerate(clean):
            if name == "size":
                want[i, name] = values.index(v or common)
            else:
                want |= {(i, f"{name}_{one}"): int(one == (v or common)) for one in values}
    assert len(got) == len(want) and {(r["id"], r["feature"]): r["value"] for r in got} == want


def test_attribute_codes_of_an_empty_table(spark):
    assert encoding.encode_attributes(spark.createDataFrame([], "id int, a string"), ["id"], ["a"]).count() == 0
