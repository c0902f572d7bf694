import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from martlake.plans import alerts, experiments, star
from martlake.streaming import jobs


def _split(src, table, out, parts):
    """Split a table file into ``parts`` files, each a separate arrival."""
    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    n = t.num_rows
    os.makedirs(out, exist_ok=True)
    for i in range(parts):
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts),
                       os.path.join(out, f"{table}-{i:03d}.parquet"))
    return out


def _same(a, b):
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.select(*a.columns).collect()), key=str)


def test_stream_upsert_equals_batch_load_in_any_split(spark, sf001, scratch):
    src = _split(sf001, "retail_store_sales", f"{scratch}/in", 5)
    out = f"{scratch}/out"
    jobs._finish(jobs.run_sales_upsert(spark, src, out, files_per_batch=1))
    # a restart over the same files neither loses nor repeats anything
    jobs._finish(jobs.run_sales_upsert(spark, src, out, files_per_batch=1))
    from martlake.plans.loading import read_loaded

    assert _same(read_loaded(spark, f"{out}/table"), star.load_retail_sales(spark, sf001))


def test_stream_suppression_equals_batch(spark, sf001, scratch):
    src = _split(sf001, "monitor_alerts", f"{scratch}/in", 4)
    q, log = jobs.run_suppress_alerts(spark, src, f"{scratch}/out", files_per_batch=1)
    jobs._finish(q)
    got = log.read(spark).where("emitted").select(*alerts.OUT_COLS)
    assert _same(got, alerts.suppress_alerts(spark, sf001))


def test_stream_attach_equals_batch(spark, sf001, scratch):
    src = _split(sf001, "experiment_events", f"{scratch}/in", 3)
    for q in jobs.run_attach_outcomes(spark, src, f"{scratch}/out", files_per_batch=1):
        jobs._finish(q)
    assert _same(jobs.resolve_matches(spark, f"{scratch}/out"), experiments.attach_outcomes(spark, sf001))


def test_stream_dedup_is_exactly_once(spark, sf001, scratch):
    src = _split(sf001, "experiment_events", f"{scratch}/in", 3)
    jobs._finish(jobs.run_dedup_events(spark, src, f"{scratch}/out", files_per_batch=1))
    got = spark.read.parquet(f"{scratch}/out/table")
    assert got.count() == got.select("event_id").distinct().count()
    assert got.count() == spark.read.parquet(f"{sf001}/experiment_events.parquet").select("event_id").distinct().count()


def test_streams_read_a_table_stored_as_a_file_or_a_folder(spark, sf001, scratch):
    table = "experiment_events.parquet"
    spark.read.parquet(f"{sf001}/{table}").repartition(3).write.parquet(f"{scratch}/{table}")
    want = spark.read.parquet(f"{sf001}/{table}").select("event_id").distinct().count()
    assert jobs.stream_dedup_events(spark, scratch).count() == want
    assert jobs.stream_dedup_events(spark, sf001).count() == want


def test_sales_upsert_of_a_folder_equals_the_batch_load(spark, sf001, scratch):
    table = "retail_store_sales.parquet"
    spark.read.parquet(f"{sf001}/{table}").repartition(3).write.parquet(f"{scratch}/{table}")
    assert _same(jobs.stream_sales_upsert(spark, scratch), star.load_retail_sales(spark, sf001))


def test_hourly_windows_are_written_once_and_equal_the_batch(spark, sf001):
    got = jobs.stream_variant_hourly_accuracy(spark, sf001)
    matched = experiments.attach_outcomes(spark, sf001)
    known = F.col("outcome").isNotNull()
    want = matched.groupBy("experiment_id", "variant", F.date_trunc("hour", "event_time").alias("window_start")).agg(
        F.count("*").alias("exposures"), F.count_if(known).alias("known"),
        F.avg(F.when(known, ((F.col("prediction") >= 0.5) == (F.col("outcome") > 0)).cast("int"))).alias("accuracy"))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want.select(*got.columns)).isEmpty()


def test_a_window_waits_until_it_is_final(spark, scratch):
    def add(*times):
        rows = [(i, "e", "u", "a", dt.datetime(2024, 5, *t), 0.9, 1.0, None) for i, t in enumerate(times)]
        spark.createDataFrame(rows, jobs.MATCHED).write.mode("append").parquet(f"{scratch}/matched")

    def run():
        query, log = jobs.run_variant_hourly_accuracy(spark, f"{scratch}/matched", f"{scratch}/out")
        query.awaitTermination()
        try:
            return sorted((r["window_start"].day, r["exposures"]) for r in spark.read.parquet(log.path).collect())
        except AnalysisException:
            # nothing is written yet
            return []

    add((1, 10), (1, 10, 30))
    assert run() == []
    add((1, 10, 59), (6, 8))
    assert run() == [(1, 3)]
    jobs.end_feed(spark, f"{scratch}/matched")
    assert run() == [(1, 3), (6, 1)]
