import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from martlake.operators.ranking import average_ranks, exact_quantiles, rank_desc, two_sample_ks


def _frame(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice(["a", "b", "c"])
        v = None if rnd.random() < 0.05 else float(rnd.choice([rnd.randint(0, 40), rnd.random() * 100]))
        rows.append((i, g, v))
    rows.append((n, "d", 5.0))  # a group with one row
    return spark.createDataFrame(rows, "id long, g string, v double")


def test_rank_desc_matches_brute_force(spark):
    df = _frame(spark)
    got = {r["id"]: r["rank"] for r in rank_desc(df, ["g"], "v").collect()}
    pdf = df.toPandas()
    for _, r in pdf.iterrows():
        if pd.isna(r["v"]):
            assert got[r["id"]] is None
        else:
            same = pdf[(pdf.g == r.g) & pdf.v.notna()]
            assert got[r["id"]] == 1 + int((same.v > r.v).sum())


def test_average_ranks_match_pandas(spark):
    df = _frame(spark)
    got = {r["id"]: r["avg_rank"] for r in average_ranks(df, ["g"], "v").collect()}
    pdf = df.toPandas().dropna()
    pdf["r"] = pdf.groupby("g")["v"].rank(method="average")
    for _, r in pdf.iterrows():
        assert abs(got[r["id"]] - r["r"]) < 1e-9


def test_exact_quantiles_match_numpy_linear(spark):
    df = _frame(spark)
    probs = [0.0, 0.25, 0.5, 0.7, 0.75, 1.0]
    q = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    pdf = df.toPandas().dropna()
    for g, part in pdf.groupby("g"):
        want = np.quantile(part.v.to_numpy(), probs)
        for i, w in enumerate(want):
            assert abs(q[g][f"q_{i}"] - w) < 1e-9


def test_exact_quantiles_without_groups(spark):
    df = spark.createDataFrame([(float(x),) for x in [3, 1, 2, 2, 10]], "v double")
    r = exact_quantiles(df, [], "v", [0.5, 0.9]).first()
    assert r["q_0"] == 2.0
    assert abs(r["q_1"] - float(np.quantile([3, 1, 2, 2, 10], 0.9))) < 1e-12


def test_two_sample_ks_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([0, 1]), float(rnd.randint(0, 30))) for _ in range(500)]
    df = spark.createDataFrame(rows, "side int, v double").withColumn("g", F.lit("x"))
    d = two_sample_ks(df, ["g"], "v", "side").first()["d"]
    a = np.sort([v for s, v in rows if s == 1])
    b = np.sort([v for s, v in rows if s == 0])
    grid = np.union1d(a, b)
    want = max(abs(np.searchsorted(a, x, side="right") / len(a) - np.searchsorted(b, x, side="right") / len(b))
               for x in grid)
    assert abs(d - want) < 1e-12
