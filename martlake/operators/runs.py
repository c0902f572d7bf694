"""Health of scheduled runs from a run log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def run_health(runs: DataFrame, as_of: dt.datetime, by: str = "pipeline") -> DataFrame:
    """Per pipeline: success rate, mean duration and interval between
    starts, hours idle since the last start, and a health score that loses
    0.3 when more than 20% of the runs of the last 24 hours failed, 0.2
    when idle over 48 hours and 0.1 when a run has been running over two
    hours.  ``runs`` has (pipeline, started_at, ended_at, status)."""
    w = Window.partitionBy(by).orderBy("started_at")
    r = runs.withColumn("_gap_h", (F.unix_micros("started_at") - F.unix_micros(F.lag("started_at").over(w))) / 3.6e9)
    now = F.lit(as_of)
    recent = F.col("started_at") > F.lit(as_of - dt.timedelta(hours=24))
    running_h = (F.unix_micros(now) - F.unix_micros("started_at")) / 3.6e9
    g = r.groupBy(by).agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg((F.col("status") == "success").cast("double")).alias("success_rate"),
        F.avg((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 6e7).alias("mean_duration_minutes"),
        F.avg("_gap_h").alias("mean_interval_hours"),
        ((F.unix_micros(now) - F.unix_micros(F.max("started_at"))) / 3.6e9).alias("idle_hours"),
        F.avg(F.when(recent, (F.col("status") == "failed").cast("double"))).alias("failure_rate_24h"),
        F.max(F.when(F.col("status") == "running", running_h)).alias("longest_running_hours"))
    penalty = (F.when(F.coalesce(F.col("failure_rate_24h"), F.lit(0.0)) > 0.2, 0.3).otherwise(0.0)
               + F.when(F.col("idle_hours") > 48, 0.2).otherwise(0.0)
               + F.when(F.coalesce(F.col("longest_running_hours"), F.lit(0.0)) > 2, 0.1).otherwise(0.0))
    return g.withColumn("health_score", F.greatest(F.lit(0.0), 1.0 - penalty))


def user_activity_summary(users: DataFrame, sessions: DataFrame, runs: DataFrame, user: str = "user_id") -> DataFrame:
    """Per user: distinct sessions, total minutes and latest session time, and
    the number, distinct items and latest time of runs.  Each side is
    aggregated on its own before the two left joins, so no user's sessions
    are multiplied by their runs, and users without activity are kept.
    ``sessions`` has (user, session_id, started_at, minutes);
    ``runs`` has (user, run_id, run_at, item)."""
    s = sessions.groupBy(user).agg(
        F.countDistinct("session_id").alias("sessions"), F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("minutes"),
        F.max("started_at").alias("last_session_at"))
    r = runs.groupBy(user).agg(F.countDistinct("run_id").alias("runs"), F.countDistinct("item").alias("distinct_items"),
                               F.max("run_at").alias("last_run_at"))
    out = users.select(user).distinct().join(s, user, "left").join(r, user, "left")
    return out.select(user, F.coalesce("sessions", F.lit(0)).alias("sessions"),
                      F.coalesce("minutes", F.lit(0.0)).alias("minutes"),
                      F.coalesce("distinct_items", F.lit(0)).alias("distinct_items"),
                      F.coalesce("runs", F.lit(0)).alias("runs"), "last_session_at", "last_run_at")
