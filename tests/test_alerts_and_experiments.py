import datetime as dt

import pandas as pd

from martlake.plans import alerts, experiments


def test_cooldown_suppression_example(spark):
    t0 = dt.datetime(2024, 10, 1, 12, 0)
    rows = [(i + 1, t0 + dt.timedelta(minutes=m), "m", "performance", None, "high", 0.5, 0.8, "x", None)
            for i, m in enumerate([0, 20, 40, 41, 75])]
    df = spark.createDataFrame(rows, "alert_id long, alert_time timestamp, model_name string, alert_type string, "
                               "feature_name string, severity string, score double, threshold double, message string, "
                               "drift_type string")
    got = sorted(r["alert_id"] for r in alerts.suppress(df).collect())
    assert got == [1, 3, 5]


def test_hash_ratio_matches_python(spark):
    import hashlib

    users = ["user_00000001", "user_12345678", "x"]
    df = spark.createDataFrame([(u,) for u in users], "user_id string")
    got = [r[0] for r in df.select(experiments.hash_ratio(df.user_id)).collect()]
    want = [(int(hashlib.md5(u.encode()).hexdigest(), 16) % 10000) / 10000 for u in users]
    assert got == want


def test_attach_first_exposure_and_last_outcome(spark):
    t = dt.datetime(2024, 11, 1, 10, 0, 0)
    s = dt.timedelta(seconds=1)
    rows = [
        (1, "e", "exposure", "u", "control", t, t + 5 * s, None, 0.7, None),
        (2, "e", "exposure", "u", "control", t + 10 * s, t + 2 * s, None, 0.2, None),
        (3, "e", "outcome", "u", None, t + 30 * s, t + 40 * s, None, None, 1.0),
        (4, "e", "outcome", "u", None, t + 31 * s, t + 50 * s, None, None, 0.0),
        (5, "e", "outcome", "u", None, t + 70 * s, t + 60 * s, None, None, 9.0),  # 60 s from exposure 2: no match
        (5, "e", "outcome", "u", None, t + 70 * s, t + 60 * s, None, None, 9.0),
    ]
    df = spark.createDataFrame(rows, "event_id long, experiment_id string, event_type string, user_id string, "
                               "variant string, event_time timestamp, received_at timestamp, "
                               "features map<string,double>, prediction double, outcome double")
    got = {r["event_id"]: (r["outcome"], r["outcome_event_id"]) for r in
           experiments.attach(df.dropDuplicates(["event_id"])).collect()}
    assert got == {1: (None, None), 2: (0.0, 4)}


def test_remap_foreign_keys_keeps_joins(spark):
    from martlake.operators.masking import remap_foreign_keys

    parent = spark.createDataFrame([(f"P{i}",) for i in range(10)], "pid string")
    child = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "id int, fk string")
    got = {r["id"]: r["fk"] for r in remap_foreign_keys(child, "fk", parent, "pid").collect()}
    assert got[1] == got[2] and got[1] in {f"P{i}" for i in range(10)}
    assert got[4] is None and got[3] in {f"P{i}" for i in range(10)}


def test_calendar_week_numbers(spark):
    import datetime as dt

    from martlake.plans.calendar import calendar_from

    b = spark.createDataFrame([(dt.date(2021, 1, 1), dt.date(2021, 12, 31))], "start date, end date")
    rows = {r["date"]: r for r in calendar_from(b).collect()}
    assert len(rows) == 365
    assert rows[dt.date(2021, 1, 1)]["week_number"] == 1  # ISO would say 53
    assert rows[dt.date(2021, 1, 3)]["week_number"] == 2  # Sunday starts week 2
    assert rows[dt.date(2021, 7, 4)]["is_holiday"] and rows[dt.date(2021, 1, 2)]["is_weekend"]
    assert rows[dt.date(2021, 1, 4)]["week_label"] == "2021-W02"
