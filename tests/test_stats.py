import math

from pyspark.sql import functions as F

from martlake.functions.stats import chi2_sf, chi2_tail, correlation, ks_pvalue, norm_cdf
from martlake.operators.ranking import two_sample_ks


def test_chi2_tail_against_table_values():
    # upper 5% points of the chi-square distribution
    for df, x in [(1, 3.841458820694124), (2, 5.991464547107979), (4, 9.487729036781154), (10, 18.307038053275146)]:
        assert abs(chi2_tail(x, df) - 0.05) < 1e-9
    assert abs(chi2_tail(2.0, 2) - math.exp(-1.0)) < 1e-12


def test_normal_and_chi2_columns(spark):
    df = spark.createDataFrame([(1.959963984540054, 3.841458820694124), (None, None)], "z double, x double")
    r = df.select(norm_cdf(F.col("z")).alias("p"), chi2_sf(F.col("x"), F.lit(1.0)).alias("q")).collect()
    assert abs(r[0]["p"] - 0.975) < 1e-12
    assert abs(r[0]["q"] - 0.05) < 1e-9
    assert r[1]["p"] is None and r[1]["q"] is None


def test_ks_pvalue_series(spark):
    df = spark.createDataFrame([(0.1, 100, 120), (0.0, 10, 10)], "d double, n long, m long")
    got = [r[0] for r in df.select(ks_pvalue(F.col("d"), F.col("n"), F.col("m"))).collect()]
    ne = 100 * 120 / 220
    want = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * ne * 0.01) for k in range(1, 101))
    assert abs(got[0] - min(1.0, max(0.0, want))) < 1e-12
    assert got[1] == 1.0


def test_ks_pvalue_of_tiny_distances_and_empty_sides(spark):
    rows = [(1e-6, 10**6, 10**6), (0.0007, 10**6, 10**6), (0.0014143, 10**6, 10**6), (None, 5, 0)]
    df = spark.createDataFrame(rows, "d double, n long, m long")
    got = [r[0] for r in df.select(ks_pvalue(F.col("d"), F.col("n"), F.col("m"))).collect()]

    def series(d):
        return 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * 5e5 * d * d) for k in range(1, 1000))

    assert got[0] == 1.0 and got[3] is None
    assert abs(got[1] - series(0.0007)) < 1e-9 and abs(got[2] - series(0.0014143)) < 1e-9


def test_ks_distance_is_null_without_a_second_sample(spark):
    df = spark.createDataFrame([("a", 1.0, 1), ("a", 2.0, 1), ("b", 1.0, 1), ("b", 3.0, 0)], "g string, v double, side int")
    got = {r["g"]: (r["n"], r["m"], r["d"]) for r in two_sample_ks(df, ["g"], "v", "side").collect()}
    assert got == {"a": (2, 0, None), "b": (1, 1, 1.0)}


def test_correlation_skips_missing_values_and_constants(spark):
    rows = [("line", 1.0, 3.0), ("line", 2.0, 5.0), ("line", 3.0, 7.0), ("line", None, 99.0), ("flat", 1.0, 2.0),
            ("flat", 2.0, 2.0), ("none", None, None)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r["g"]: r["c"] for r in df.groupBy("g").agg(correlation("x", "y").alias("c")).collect()}
    assert abs(got["line"] - 1) < 1e-12 and got["flat"] is None and got["none"] is None
