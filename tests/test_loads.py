import datetime as dt
from decimal import Decimal


from martlake.plans import loading, star
from martlake.plans.connectors import RETAIL
from martlake.sources.schemas import DDL

T = dt.datetime
D = dt.date


def _feed(spark, rows):
    return spark.createDataFrame(rows, DDL["retail_store_sales"])


def test_current_sales_rules(spark, scratch):
    # invented feed rows: resends, a correction, a NULL report date, exact copies and dirty keys
    k = ("AC1", "rc-7001")
    rows = [
        (*k, T(2024, 1, 2), D(2024, 1, 2), "0000001", "00000001", "u", D(2024, 1, 1), D(2024, 1, 1), Decimal("5"), Decimal("1")),
        (*k, T(2024, 1, 5), D(2024, 1, 3), " 0000001\t", "00000001", "u", D(2024, 1, 1), D(2024, 1, 1), Decimal("7"), Decimal("1")),
        (*k, T(2024, 1, 9), None, "0000001", "00000001", "u", D(2024, 1, 1), D(2024, 1, 1), Decimal("9"), Decimal("1")),
        (*k, T(2024, 1, 5), D(2024, 1, 3), "st2", "p", None, D(2024, 1, 1), D(2024, 1, 1), Decimal("1"), None),
        (*k, T(2024, 1, 5), D(2024, 1, 3), "ST2", " p", None, D(2024, 1, 1), D(2024, 1, 1), Decimal("2"), None),
        (*k, T(2024, 1, 5), D(2024, 1, 3), "ST2", " p", None, D(2024, 1, 1), D(2024, 1, 1), Decimal("2"), None),
        (None, "rc-7001", T(2024, 1, 5), D(2024, 1, 3), "S", "P", None, D(2024, 1, 1), D(2024, 1, 1), None, None),
        (*k, T(2024, 1, 5), D(2024, 1, 3), "\t", "P", None, D(2024, 1, 1), D(2024, 1, 1), None, None),
    ]
    _feed(spark, rows).write.parquet(f"{scratch}/retail_store_sales.parquet")
    got = {(r["store_key"], r["product_key"]): r for r in star.load_retail_sales(spark, scratch).collect()}
    assert set(got) == {("0000001", "00000001"), ("ST2", "P")}
    assert got[("0000001", "00000001")]["sales_amount"] == Decimal("7")
    assert got[("ST2", "P")]["sales_amount"] == Decimal("2")


def test_incremental_load_equals_full_load(spark, sf001, scratch):
    target = f"{scratch}/source_sales"
    cuts = [T(2023, 6, 1), T(2024, 1, 1), T(2024, 7, 1), None]
    for cut in cuts:
        loading.incremental_sales_load(spark, sf001, target, until=cut)
    # replaying the last load changes nothing
    loading.incremental_sales_load(spark, sf001, target)
    inc = loading.read_loaded(spark, target)
    full = star.load_retail_sales(spark, sf001)
    a = sorted(map(tuple, inc.select(*full.columns).collect()), key=str)
    b = sorted(map(tuple, full.collect()), key=str)
    assert a == b


def test_load_ignores_key_case_and_padding(spark, sf001):
    full = star.load_retail_sales(spark, sf001)
    keys = full.select("store_key", "product_key").collect()
    assert all(k == k.strip().upper() for r in keys for k in r if k is not None)
    assert full.groupBy("account_id", "connector_id", "store_key", "product_key", "end_date").count().where(
        "count > 1").count() == 0


def test_history_keeps_one_version_per_start(spark):
    from pyspark.sql import functions as F

    from martlake.operators.incremental import scd2_history

    rows = [("k", 1, "a"), ("k", 2, "b"), ("k", 2, "c"), ("k", 3, "c"), ("k", 4, None)]
    df = spark.createDataFrame(rows, "key string, at int, name string")
    got = scd2_history(df, ["key"], [F.col("at"), F.col("name")], ["name"], "at")
    assert sorted(map(tuple, got.select("valid_from", "valid_to", "name", "is_current").collect())) == [
        (1, 2, "a", False), (2, 4, "c", False), (4, None, None, True)]
