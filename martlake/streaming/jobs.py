"""Streaming versions of the batch jobs.  Each ``run_*`` function starts a
query over files arriving under ``source_dir`` (matching ``pattern``),
writes to ``out_dir`` with its checkpoint there, and returns the query; the
``stream_*`` functions run one on-demand pass over a data folder and return
the final table, which equals the batch job over the same input."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from martlake.functions.cleaning import normalize_key
from martlake.operators import incremental
from martlake.plans import alerts as alert_plans
from martlake.plans import experiments as exp_plans
from martlake.plans import loading, star
from martlake.plans.connectors import RETAIL
from martlake.session import configure, work_path
from martlake.sources.schemas import schema
from martlake.streaming.sinks import KeyedLog
from martlake.streaming.state import suppress_state


def read_stream(spark: SparkSession, source_dir: str, table: str, pattern: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Arriving Parquet files of ``table`` read with its declared schema.

    Everything under ``source_dir`` whose name matches ``pattern`` is read: single
    files, and folders of part files as Spark writes them."""
    configure(spark)
    r = spark.readStream.schema(schema(table))
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    # braces make any name a pattern; a stream takes a plain path for a folder and fails on a file
    return r.parquet(f"{source_dir}/{{{pattern or table + '*.parquet'}}}")


def _start(writer, available_now: bool):
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _finish(q) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ------------------------------------------------------------ sales upsert

def run_sales_upsert(spark: SparkSession, source_dir: str, out_dir: str, pattern: str | None = None,
                     files_per_batch: int | None = None, available_now: bool = True):
    c = RETAIL
    s = read_stream(spark, source_dir, c.sales, pattern, files_per_batch)
    s = s.withColumns({c.store_key: normalize_key(c.store_key), c.product_key: normalize_key(c.product_key)})
    s = s.where(F.col("account_id").isNotNull() & F.col("connector_id").isNotNull() & F.col(c.store_key).isNotNull()
                & F.col(c.product_key).isNotNull() & F.col("end_date").isNotNull())
    target = f"{out_dir}/table"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        b = star.current_sales_from(batch, c).withColumn("end_month", F.date_format("end_date", "yyyy-MM"))
        incremental.merge_latest(batch.sparkSession, target, b, loading.sales_keys(c), loading.sales_order(c),
                                 "end_month", f"{out_dir}/staging")

    w = s.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{out_dir}/checkpoint")
    return _start(w, available_now)


def stream_sales_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_path(spark, "stream_sales_upsert", fresh=True)
    _finish(run_sales_upsert(spark, base_dir, out, pattern="retail_store_sales.parquet"))
    return loading.read_loaded(spark, f"{out}/table")


# --------------------------------------------------------- event dedupe

def run_dedup_events(spark: SparkSession, source_dir: str, out_dir: str, pattern: str | None = None,
                     files_per_batch: int | None = None, lateness: str = "3 days", available_now: bool = True):
    s = read_stream(spark, source_dir, "experiment_events", pattern, files_per_batch)
    d = s.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["event_id"])
    w = (d.writeStream.format("parquet").option("path", f"{out_dir}/table")
         .option("checkpointLocation", f"{out_dir}/checkpoint").outputMode("append"))
    return _start(w, available_now)


def stream_dedup_events(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_path(spark, "stream_dedup_events", fresh=True)
    _finish(run_dedup_events(spark, base_dir, out, pattern="experiment_events.parquet"))
    return spark.read.parquet(f"{out}/table")


# --------------------------------------------------------- alerts per minute

SEVERITY_RANK = {"medium": 1, "high": 2, "critical": 3}


def run_alerts_per_minute(spark: SparkSession, source_dir: str, out_dir: str, pattern: str | None = None,
                          files_per_batch: int | None = None, lateness: str = "1 day", available_now: bool = True):
    s = read_stream(spark, source_dir, "monitor_alerts", pattern, files_per_batch)
    d = s.withWatermark("alert_time", lateness).dropDuplicatesWithinWatermark(["alert_id"])
    rank = F.coalesce(F.create_map(*[x for k, v in SEVERITY_RANK.items() for x in (F.lit(k), F.lit(v))])[
        F.col("severity")], F.lit(0))
    agg = d.groupBy(F.window("alert_time", "1 minute").alias("w"), "alert_type").agg(
        F.count(F.lit(1)).alias("alert_count"), F.max(F.struct(rank.alias("r"), F.col("severity").alias("s"))).alias("m"))
    log = KeyedLog(f"{out_dir}/table", ["window_start", "alert_type"])

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.select(F.col("w.start").alias("window_start"), "alert_type", "alert_count",
                               F.col("m.s").alias("max_severity")), batch_id)

    w = agg.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{out_dir}/checkpoint")
    return _start(w, available_now), log


def stream_alerts_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_path(spark, "stream_alerts_per_minute", fresh=True)
    q, log = run_alerts_per_minute(spark, base_dir, out, pattern="monitor_alerts.parquet")
    _finish(q)
    return log.read(spark)


# ------------------------------------------------------ alert suppression

STATE_SCHEMA = "anchor double, pending string"
DECISION_SCHEMA = ("alert_id bigint, alert_time timestamp, model_name string, alert_type string, "
                   "feature_name string, severity string, score double, emitted boolean")


def run_suppress_alerts(spark: SparkSession, source_dir: str, out_dir: str, pattern: str | None = None,
                        files_per_batch: int | None = None, lateness: str = "1 day", available_now: bool = True):
    s = read_stream(spark, source_dir, "monitor_alerts", pattern, files_per_batch)
    s = s.withColumn("cooldown_s", alert_plans.cooldown_seconds().cast("double")).withWatermark("alert_time", lateness)
    decided = s.groupBy(*alert_plans.KEY).applyInPandasWithState(
        suppress_state, DECISION_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.EventTimeTimeout)
    log = KeyedLog(f"{out_dir}/table", ["alert_id"])
    w = decided.writeStream.outputMode("update").foreachBatch(lambda b, i: log.write(b, i)).option(
        "checkpointLocation", f"{out_dir}/checkpoint")
    return _start(w, available_now), log


def stream_suppress_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_path(spark, "stream_suppress_alerts", fresh=True)
    q, log = run_suppress_alerts(spark, base_dir, out, pattern="monitor_alerts.parquet")
    _finish(q)
    return log.read(spark).where(F.col("emitted")).select(*alert_plans.OUT_COLS)


# ------------------------------------------------------ outcome attachment

def run_attach_outcomes(spark: SparkSession, source_dir: str, out_dir: str, pattern: str | None = None,
                        files_per_batch: int | None = None, lateness: str = "3 days", available_now: bool = True):
    """Two queries: deduplicated exposures, and a watermarked stream-stream
    interval join producing candidate (exposure, outcome) pairs within 60
    seconds.  Join state is checkpointed; the sink keeps all candidates and
    ``resolve_matches`` picks the first recorded exposure per outcome and
    the last recorded outcome per exposure."""
    ev = read_stream(spark, source_dir, "experiment_events", pattern, files_per_batch).withWatermark(
        "event_time", lateness).dropDuplicatesWithinWatermark(["event_id"])
    exp = ev.where(F.col("event_type") == "exposure")
    out = ev.where(F.col("event_type") == "outcome").select(
        F.col("event_id").alias("o_id"), F.col("experiment_id").alias("o_exp"), F.col("user_id").alias("o_user"),
        F.col("event_time").alias("o_time"), F.col("received_at").alias("o_received"), "outcome")
    window = exp_plans.OUTCOME_WINDOW_SECONDS
    cond = ((F.col("experiment_id") == F.col("o_exp")) & (F.col("user_id") == F.col("o_user"))
            & (F.col("o_time") > F.col("event_time") - F.expr(f"INTERVAL {window} SECONDS"))
            & (F.col("o_time") < F.col("event_time") + F.expr(f"INTERVAL {window} SECONDS")))
    pairs = exp.select("event_id", "experiment_id", "user_id", "event_time", F.col("received_at").alias("e_received")) \
        .join(out, cond)
    q1 = _start(exp.select("event_id", "experiment_id", "user_id", "variant", "event_time", "prediction",
                           "received_at").writeStream.format("parquet").option("path", f"{out_dir}/exposures")
                .option("checkpointLocation", f"{out_dir}/checkpoint_exposures"), available_now)
    q2 = _start(pairs.select("event_id", "e_received", "o_id", "o_received", "outcome").writeStream.format("parquet")
                .option("path", f"{out_dir}/pairs").option("checkpointLocation", f"{out_dir}/checkpoint_pairs"),
                available_now)
    return q1, q2


def resolve_matches(spark: SparkSession, out_dir: str) -> DataFrame:
    from pyspark.sql import Window

    exp = spark.read.parquet(f"{out_dir}/exposures").dropDuplicates(["event_id"])
    pairs = spark.read.parquet(f"{out_dir}/pairs").dropDuplicates(["event_id", "o_id"])
    first = pairs.withColumn("_r", F.row_number().over(Window.partitionBy("o_id").orderBy("e_received", "event_id")))
    first = first.where("_r = 1")
    last = first.withColumn("_r2", F.row_number().over(
        Window.partitionBy("event_id").orderBy(F.col("o_received").desc(), F.col("o_id").desc()))).where("_r2 = 1")
    return exp.select("event_id", "experiment_id", "user_id", "variant", "event_time", "prediction").join(
        last.select("event_id", "outcome", F.col("o_id").alias("outcome_event_id")), "event_id", "left")


def stream_attach_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_path(spark, "stream_attach_outcomes", fresh=True)
    for q in run_attach_outcomes(spark, base_dir, out, pattern="experiment_events.parquet"):
        _finish(q)
    return resolve_matches(spark, out)


# ------------------------------------------------ hourly variant accuracy

MATCHED = ("event_id bigint, experiment_id string, user_id string, variant string, event_time timestamp, "
           "prediction double, outcome double, outcome_event_id bigint")


def end_feed(spark: SparkSession, matched_dir: str) -> None:
    """Tell readers of ``matched_dir`` that no more exposures follow: a row of the
    far future makes all windows final, while its own is never written."""
    end = dt.datetime(9999, 1, 1)
    spark.createDataFrame([(None, None, None, None, end, None, None, None)], MATCHED).write.mode("append").parquet(matched_dir)


def run_variant_hourly_accuracy(spark: SparkSession, matched_dir: str, out_dir: str, lateness: str = "3 days",
                                available_now: bool = True):
    """Hourly windows over the matched exposures (a folder of Parquet files
    with the attach_outcomes columns), each written once, when it is final:
    ``lateness`` after its end, or when ``end_feed`` closes the folder."""
    s = spark.readStream.schema(MATCHED).parquet(matched_dir).withWatermark("event_time", lateness)
    known = F.col("outcome").isNotNull()
    right = F.coalesce((F.col("prediction") >= 0.5) == (F.col("outcome") > 0), F.lit(False))
    agg = s.groupBy("experiment_id", "variant", F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("exposures"), F.count_if(known).alias("known"),
        F.count_if(known & right).alias("_right"))
    log = KeyedLog(f"{out_dir}/table", ["experiment_id", "variant", "window_start"])

    def write(batch, batch_id):
        log.write(batch.select("experiment_id", "variant", F.col("w.start").alias("window_start"), "exposures",
                               "known", F.when(F.col("known") > 0, F.col("_right") / F.col("known")).alias("accuracy")),
                  batch_id)

    w = agg.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", f"{out_dir}/checkpoint")
    return _start(w, available_now), log


def stream_variant_hourly_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_path(spark, "stream_variant_hourly_accuracy", fresh=True)
    for q in run_attach_outcomes(spark, base_dir, f"{out}/attach", pattern="experiment_events.parquet"):
        _finish(q)
    resolve_matches(spark, f"{out}/attach").write.parquet(f"{out}/matched")
    _finish(run_variant_hourly_accuracy(spark, f"{out}/matched", f"{out}/hourly")[0])
    end_feed(spark, f"{out}/matched")
    q, log = run_variant_hourly_accuracy(spark, f"{out}/matched", f"{out}/hourly")
    _finish(q)
    return log.read(spark)


# ------------------------------------------------------------ drift monitor

def run_drift_monitor(spark: SparkSession, source_dir: str, baseline: DataFrame, out_dir: str,
                      pattern: str | None = None, files_per_batch: int | None = None, bins: int = 10,
                      psi_alert: float = 0.2, available_now: bool = True):
    s = read_stream(spark, source_dir, "model_scores", pattern, files_per_batch).withWatermark("scored_at", "1 hour")
    j = s.join(F.broadcast(baseline), ["model_name", "model_version"], "left")
    ok_p = F.col("probability").isNotNull() & ~F.isnan("probability")
    in_range = ok_p & (F.col("probability") >= F.col("lo")) & (F.col("probability") <= F.col("hi")) & (
        F.col("hi") > F.col("lo"))
    b = F.greatest(F.lit(1), F.ceil((F.col("probability") - F.col("lo")) / (F.col("hi") - F.col("lo")) * bins))
    agg = j.groupBy("model_name", "model_version", F.window("scored_at", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label").isNotNull()).alias("labelled"),
        F.count_if(F.col("label").isNotNull() & (F.col("label") == F.col("prediction"))).alias("_right"),
        F.avg(F.when(ok_p, F.col("probability"))).alias("mean_probability"),
        *[F.count_if(in_range & (b == i)).alias(f"c{i}") for i in range(1, bins + 1)],
        *[F.first(f"r{i}").alias(f"r{i}") for i in range(1, bins + 1)])
    log = KeyedLog(f"{out_dir}/table", ["model_name", "model_version", "window_start"])

    def write(batch, batch_id):
        tot = sum(F.col(f"c{i}") for i in range(1, bins + 1))
        terms = []
        for i in range(1, bins + 1):
            c, r = F.col(f"c{i}") / tot, F.col(f"r{i}")
            terms.append(F.when((c > 0) & (r > 0), (c - r) * F.log(c / r)).otherwise(F.lit(0.0)))
        psi = F.when((tot > 0) & F.col("r1").isNotNull(), sum(terms))
        out = batch.select("model_name", "model_version", F.col("w.start").alias("window_start"), "rows", "labelled",
                           F.when(F.col("labelled") > 0, F.col("_right") / F.col("labelled")).alias("accuracy"),
                           "mean_probability", psi.alias("psi"))
        log.write(out.withColumn("drift_alert", F.coalesce(F.col("psi") > psi_alert, F.lit(False))), batch_id)

    w = agg.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{out_dir}/checkpoint")
    return _start(w, available_now), log


def stream_drift_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    from martlake.sources.readers import Tables

    out = work_path(spark, "stream_drift_monitor", fresh=True)
    from martlake.plans.monitoring import baseline_bins

    base = baseline_bins(Tables(spark, base_dir)("model_scores"))
    q, log = run_drift_monitor(spark, base_dir, base, out, pattern="model_scores.parquet")
    _finish(q)
    return log.read(spark).drop("drift_alert")


# ---------------------------------------------------------- scoring stream

def run_score_customers(spark: SparkSession, source_dir: str, model, fit, version: str, out_dir: str,
                        pattern: str | None = None, files_per_batch: int | None = None, available_now: bool = True):
    from martlake.plans.ml import score_customers

    s = read_stream(spark, source_dir, "customer_profiles", pattern, files_per_batch)
    scored = score_customers(s, model, fit, version)
    w = (scored.writeStream.format("parquet").option("path", f"{out_dir}/table")
         .option("checkpointLocation", f"{out_dir}/checkpoint").outputMode("append"))
    return _start(w, available_now)


def stream_score_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    from martlake.plans.ml import saved_classifier

    model, fit, version = saved_classifier(spark, base_dir)
    out = work_path(spark, "stream_score_customers", fresh=True)
    _finish(run_score_customers(spark, base_dir, model, fit, version, out, pattern="customer_profiles.parquet"))
    return spark.read.parquet(f"{out}/table")
