import hashlib

from pyspark.sql import functions as F

from martlake.functions.cleaning import clean_by_type, clean_text, normalize_key
from martlake.functions.keys import hash_id, ratio4


def test_normalize_key_spellings(spark):
    rows = [(" 0000001\t",), ("st1",), ("\t",), (None,), ("00\u001a00003",), ("",)]
    df = spark.createDataFrame(rows, "k string")
    got = [r[0] for r in df.select(normalize_key("k")).collect()]
    assert got == ["0000001", "ST1", None, None, "00 00003", None]


def test_clean_by_type_rules(spark):
    df = spark.createDataFrame([(" ac ", 7001, None, " x\u001ay ", None)],
                               "account_id string, connector_id int, amount decimal(18,4), name string, d date")
    r = clean_by_type(df).first()
    assert r["account_id"] == " ac "
    assert r["connector_id"] == "7001"
    assert str(r["amount"]) == "0.0000"
    assert r["name"] == "X Y"
    assert r["d"] is None


def test_hash_id_matches_python_md5_with_null_sentinel(spark):
    df = spark.createDataFrame([("a", None, "2024-01-02")], "x string, y string, z string").withColumn(
        "z", F.to_date("z"))
    got = df.select(hash_id("x", "y", "z")).first()[0]
    assert got == hashlib.md5(b"a-_null_-2024-01-02").hexdigest()


def test_ratio_is_null_on_zero_and_rounds_half_up(spark):
    df = spark.createDataFrame([("1.00005", "1"), ("5", "0"), ("2", "3")], "a string, b string").select(
        F.col("a").cast("decimal(18,6)").alias("a"), F.col("b").cast("decimal(18,4)").alias("b"))
    got = [r[0] for r in df.select(ratio4("a", "b")).collect()]
    assert [None if g is None else str(g) for g in got] == ["1.0001", None, "0.6667"]


def test_clean_text_keeps_null(spark):
    df = spark.createDataFrame([(None,), ("  a b ",)], "s string")
    assert [r[0] for r in df.select(clean_text("s")).collect()] == [None, "A B"]


def test_standardize_sales_drops_bad_rows(spark):
    from martlake.functions.cleaning import standardize_sales

    df = spark.createDataFrame([("20240131", 5.0), ("2024013x", 1.0), ("20240201", -1.0), ("20240202", None),
                                (None, 2.0)], "k string, amount double")
    got = [(str(r["sales_date"]), r["amount"]) for r in standardize_sales(df, "k", ["amount"]).collect()]
    assert got == [("2024-01-31", 5.0)]


def test_stratified_split_keeps_class_shares(spark):
    from martlake.operators.features import split_dataset

    rows = [(i, "a" if i % 10 < 7 else "b") for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, cls string")
    got = split_dataset(df, "id", stratify="cls").groupBy("cls", "split").count().collect()
    counts = {(r["cls"], r["split"]): r["count"] for r in got}
    for cls, n in (("a", 1400), ("b", 600)):
        assert abs(counts[(cls, "train")] - 0.8 * n) <= 1
    plain = split_dataset(df, "id").groupBy("split").count().collect()
    assert abs({r["split"]: r["count"] for r in plain}["train"] - 1600) < 120
