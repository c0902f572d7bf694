"""Kendall correlation and curve points against counting all pairs and rows."""

import datetime as dt
import math
import random

import pytest
from martlake.operators.rank_correlation import kendall_tau
from martlake.plans import governance, monitoring
from martlake.sources.readers import Tables


def tau_of_all_pairs(rows):
    rows = [(x, y) for x, y in rows if x is not None and y is not None and x == x and y == y]
    score = tied_x = tied_y = 0
    for i, (x, y) in enumerate(rows):
        for u, v in rows[:i]:
            score += ((x > u) - (x < u)) * ((y > v) - (y < v))
            tied_x += x == u
            tied_y += y == v
    pairs = len(rows) * (len(rows) - 1) // 2
    divisor = math.sqrt((pairs - tied_x) * (pairs - tied_y))
    return len(rows), score / divisor if divisor else None


@pytest.mark.parametrize("range_rows", [1 << 17, 40, 9])
def test_kendall_equals_counting_all_pairs(spark, range_rows):
    draw = random.Random(5)
    rows = []
    for _ in range(260):
        x = draw.gauss(0, 1)
        # a third of all rows share one value
        spike = 0.0 if draw.random() < 0.35 else x + draw.gauss(0, 1)
        rows.append((x, draw.choice([None, math.nan, -x, -x, math.inf]), spike, draw.randrange(3), 7, None))
    names = ["steady", "gaps", "spike", "few", "constant", "empty"]
    df = spark.createDataFrame(rows, "steady double, gaps double, spike double, few int, constant int, empty double")
    got = {(r["column_a"], r["column_b"]): (r["n"], r["correlation"]) for r in kendall_tau(df, names, range_rows).collect()}
    assert len(got) == 15
    for (a, b), (n, tau) in got.items():
        want_n, want = tau_of_all_pairs([(r[names.index(a)], r[names.index(b)]) for r in rows])
        assert n == want_n and tau == (want if want is None else pytest.approx(want, abs=1e-12)), (a, b)


def test_kendall_of_an_empty_table(spark):
    got = kendall_tau(spark.createDataFrame([], "b double, a int"), ["b", "a"]).collect()
    assert [tuple(r) for r in got] == [("a", "b", 0, None)]


def test_area_under_the_points_is_the_reported_one(spark, sf001):
    areas = {(r["model_name"], r["model_version"]): r["roc_auc"] for r in monitoring.roc_pr_curves(spark, sf001).collect()}
    curves = {}
    for r in monitoring.roc_pr_points(spark, sf001).collect():
        curves.setdefault((r["model_name"], r["model_version"]), [(0.0, 0.0)]).append((r["fpr"], r["tpr"]))
    assert curves.keys() == areas.keys()
    for model, points in curves.items():
        points.sort()
        area = sum((x - u) * (y + v) / 2 for (u, v), (x, y) in zip(points, points[1:]))
        assert area == pytest.approx(areas[model])


def test_freshness_follows_the_tag_of_each_table(spark, sf001):
    t = Tables(spark, sf001)
    newest = max(r[0] for r in t("retail_store_sales").select("ingestion_timestamp").collect() if r[0])
    late = newest + dt.timedelta(hours=3) - dt.timedelta(microseconds=1)
    got = {r["table_name"]: r for r in governance.warehouse_freshness(spark, sf001, late).collect()}
    assert len(got) == 9
    loaded = got["load_retail_sales"]
    assert (loaded["latest_update"], loaded["hours_since_update"], loaded["freshness_status"]) == (newest, 2, "FRESH")
    day_later = {r["table_name"]: r["freshness_status"] for r in governance.warehouse_freshness(
        spark, sf001, late + dt.timedelta(days=1)).collect()}
    assert day_later["load_retail_sales"] == "STALE"
    nothing = governance.warehouse_freshness(spark, sf001, dt.datetime(1950, 1, 1)).collect()
    assert {(r["latest_update"], r["hours_since_update"], r["freshness_status"]) for r in nothing} == {(None, None, "STALE")}
