"""Monitoring-alert handling: cooldown suppression, summaries, retention."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.sources.readers import Tables

# Cooldown after an emitted alert, in minutes, by alert type.
COOLDOWN_MINUTES = {"performance": 30, "drift": 60, "anomaly_rate": 15}
DEFAULT_COOLDOWN = 30
KEY = ["model_name", "alert_type", "feature_name"]
OUT_COLS = ["alert_id", "alert_time", "model_name", "alert_type", "feature_name", "severity", "score"]


def cooldown_seconds() -> F.Column:
    c = None
    for t, m in COOLDOWN_MINUTES.items():
        c = F.when(F.col("alert_type") == t, m * 60) if c is None else c.when(F.col("alert_type") == t, m * 60)
    return c.otherwise(DEFAULT_COOLDOWN * 60)


def unique_alerts(t: Tables) -> DataFrame:
    return t("monitor_alerts").dropDuplicates(["alert_id"])


def _scan(pdf: pd.DataFrame) -> pd.DataFrame:
    """Emit the first alert of each session, then each alert at least the
    cooldown after the last emitted one.  A batch holds many independent
    sessions; the scan restarts at each one."""
    pdf = pdf.sort_values(["_sid", "alert_time", "alert_id"])
    keep, last, current = [], None, None
    for sid, ts, cd in zip(pdf["_sid"].to_numpy(), pdf["_ts"].to_numpy(), pdf["_cd"].to_numpy()):
        if sid != current:
            current, last = sid, None
        if last is None or ts - last >= cd:
            keep.append(True)
            last = ts
        else:
            keep.append(False)
    return pdf.loc[keep, OUT_COLS]


def suppress(alerts: DataFrame, buckets: int = 64) -> DataFrame:
    """Cooldown suppression per (model, type, feature).  A gap of at least
    the cooldown since the previous alert always emits, so the time line of
    each key is cut there into independent sessions (a JVM window).  The
    sessions are hashed into ``buckets`` groups, so one pandas call scans
    many short sessions and a hot key's sessions spread over many tasks."""
    a = alerts.withColumns({"_ts": F.unix_micros("alert_time") / 1e6, "_cd": cooldown_seconds().cast("double")})
    w = Window.partitionBy(*KEY).orderBy("alert_time", "alert_id")
    gap = F.col("_ts") - F.lag("_ts").over(w)
    a = a.withColumn("_new", F.when(gap.isNull() | (gap >= F.col("_cd")), 1).otherwise(0))
    a = a.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    a = a.withColumn("_sid", F.xxhash64(*KEY, "_session"))
    schema = ("alert_id bigint, alert_time timestamp, model_name string, alert_type string, feature_name string, "
              "severity string, score double")
    return a.select(*OUT_COLS, "_ts", "_cd", "_sid").groupBy(F.pmod("_sid", F.lit(buckets)).alias("_g")) \
        .applyInPandas(_scan, schema)


def suppress_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return suppress(unique_alerts(Tables(spark, base_dir)))


def alert_summary(spark: SparkSession, base_dir: str, as_of: dt.datetime = dt.datetime(2024, 12, 31, 12)) -> DataFrame:
    a = unique_alerts(Tables(spark, base_dir)).where(F.col("alert_time") <= F.lit(as_of))
    recent = F.col("alert_time") > F.lit(as_of - dt.timedelta(hours=24))
    windows = F.array(F.lit("all"), F.when(recent, F.lit("last_24h")))
    x = a.select(F.explode(F.filter(windows, lambda w: w.isNotNull())).alias("window"), "severity", "alert_type",
                 "feature_name")
    groupings = F.array(F.struct(F.lit("total").alias("grouping"), F.lit(None).cast("string").alias("value")),
                        F.struct(F.lit("severity").alias("grouping"), F.col("severity").alias("value")),
                        F.struct(F.lit("alert_type").alias("grouping"), F.col("alert_type").alias("value")))
    g = x.select("window", "feature_name", F.inline(groupings)).groupBy("window", "grouping", "value").agg(
        F.count(F.lit(1)).alias("alert_count"), F.array_sort(F.collect_set("feature_name")).alias("features"))
    base = spark.createDataFrame([("all", "total"), ("last_24h", "total")], "window string, grouping string")
    totals = base.join(g.where(F.col("grouping") == "total"), ["window", "grouping"], "left").select(
        "window", "grouping", F.lit(None).cast("string").alias("value"),
        F.coalesce("alert_count", F.lit(0)).cast("long").alias("alert_count"),
        F.coalesce("features", F.array().cast("array<string>")).alias("features"))
    return totals.unionByName(g.where(F.col("grouping") != "total"))


def retention_cutoff(as_of: dt.datetime, days: int) -> dt.datetime:
    return as_of - dt.timedelta(days=days)


def purge_expired_alerts(spark: SparkSession, base_dir: str, as_of: dt.datetime = dt.datetime(2024, 12, 31),
                         days: int = 30) -> DataFrame:
    """Alerts inside the retention window (copies kept as delivered)."""
    return Tables(spark, base_dir)("monitor_alerts").where(F.col("alert_time") >= F.lit(retention_cutoff(as_of, days)))


def apply_retention(spark: SparkSession, path: str, staging_path: str, as_of: dt.datetime, days: int = 30,
                    ts: str = "alert_time") -> int:
    """Rewrite the stored log at ``path`` without rows older than the cutoff
    and return how many were removed.  The kept rows are first written to
    ``staging_path`` (a location this job owns) and then copied back, so the
    log is never read and overwritten in one pass."""
    df = spark.read.parquet(path)
    cutoff = F.lit(retention_cutoff(as_of, days))
    removed = df.where(F.col(ts) < cutoff).count()
    if removed:
        df.where(F.col(ts) >= cutoff).write.mode("overwrite").parquet(staging_path)
        spark.read.parquet(staging_path).write.mode("overwrite").parquet(path)
    return removed
