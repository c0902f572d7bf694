"""Incremental loading on plain Parquet: high-water filters, ordered upserts
into month partitions, delete-and-insert refreshes, schema sync and type 2
history.

An upsert computes the new state of only the partitions a batch touches,
writes it to a staging folder owned by the job, then replaces those
partitions (dynamic partition overwrite).  That is repeatable, not atomic:
re-running a batch gives the same table."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.operators.dedupe import latest_per_key

EPOCH_START = dt.datetime(1900, 1, 1)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return False
    # a dynamic partition overwrite leaves no _SUCCESS marker, so look for
    # any data file or partition folder instead
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(p))


def high_water(spark: SparkSession, target_path: str, ts: str) -> dt.datetime:
    """The largest ``ts`` of the target, 1900-01-01 when it is empty.  The
    one value is collected so the source filter is a literal the scan can
    use for file and row-group skipping."""
    if not table_exists(spark, target_path):
        return EPOCH_START
    v = spark.read.parquet(target_path).agg(F.max(ts)).first()[0]
    return v or EPOCH_START


def new_since_high_water(src: DataFrame, hw: dt.datetime, ts: str) -> DataFrame:
    return src.where(F.col(ts) > F.lit(hw))


def new_with_lookback(src: DataFrame, bound: dt.date, col: str) -> DataFrame:
    """Late-data form: rows with ``col`` on or after ``bound``."""
    return src.where(F.col(col) >= F.lit(bound))


def merge_latest(spark: SparkSession, target_path: str, batch: DataFrame, keys: Sequence[str],
                 order: Sequence[Column], partition_col: str, staging_root: str) -> None:
    """Ordered upsert: for every key the row first in ``order`` among the
    target and the batch wins, so batches may arrive in any order and a
    replayed batch changes nothing.  Only partitions present in the batch
    are read and rewritten."""
    parts = [r[0] for r in batch.select(partition_col).distinct().collect()]
    if not parts:
        return
    candidates = batch
    if table_exists(spark, target_path):
        current = spark.read.parquet(target_path).where(F.col(partition_col).isin(parts))
        candidates = current.unionByName(batch.select(*current.columns))
    merged = latest_per_key(candidates, keys, order)
    staging = f"{staging_root}/{uuid.uuid4().hex}"
    merged.write.mode("overwrite").partitionBy(partition_col).parquet(staging)
    (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(target_path))


def merge_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], exclude: Sequence[str] = ()) -> DataFrame:
    """Unordered upsert: batch rows replace target rows of the same key
    (columns in ``exclude`` keep the target value), other rows are added.
    A full outer join with a presence flag, so an update to NULL is kept."""
    b = batch.withColumn("_in_batch", F.lit(True))
    t = target.withColumn("_in_target", F.lit(True))
    j = t.alias("t").join(b.alias("b"), list(keys), "full")
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in exclude:
            cols.append(F.when(F.col("_in_target"), F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
        else:
            cols.append(F.when(F.col("_in_batch"), F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    return j.select(*cols)


def delete_insert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Type 1 refresh: every row of an incoming key is replaced."""
    return target.join(batch.select(*keys).distinct(), list(keys), "left_anti").unionByName(
        batch.select(*target.columns))


def sync_schema(target: DataFrame, batch: DataFrame, mode: str = "sync_all_columns") -> DataFrame:
    """Align the target with the batch's columns: new columns are added as
    typed NULLs, removed ones dropped; ``fail`` raises on any difference."""
    tcols = {f.name: f.dataType for f in target.schema.fields}
    bcols = {f.name: f.dataType for f in batch.schema.fields}
    if mode == "fail" and tcols != bcols:
        raise ValueError(f"schema changed: added {sorted(set(bcols) - set(tcols))}, "
                         f"removed {sorted(set(tcols) - set(bcols))}")
    if mode == "append_new_columns":
        names = list(tcols) + [c for c in bcols if c not in tcols]
    else:
        names = list(bcols)
    types = {**tcols, **bcols}
    return target.select(*[F.col(c) if c in tcols else F.lit(None).cast(types[c]).alias(c) for c in names])


def version_starts(df: DataFrame, keys: Sequence[str], order: Sequence[Column], tracked: Sequence[str]) -> DataFrame:
    """The rows whose tracked attributes differ (NULL equal to NULL) from those
    of the previous row of the key.  Later rows can be compared with these alone."""
    w = Window.partitionBy(*keys).orderBy(*order)
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.lag(c).over(w)) for c in tracked])
    first = F.lag(F.lit(1)).over(w).isNull()
    return df.withColumn("_start", first | changed).where(F.col("_start")).drop("_start")


def with_validity(starts: DataFrame, keys: Sequence[str], order: Sequence[Column], valid_from: str) -> DataFrame:
    """``starts`` with ``valid_to``, when the next version of the key starts, and ``is_current``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return starts.withColumns({"valid_to": F.lead(valid_from).over(w), "is_current": F.lead(F.lit(1)).over(w).isNull()})


def ever_valid(versions: DataFrame, valid_from: str) -> DataFrame:
    """Without versions that were replaced at the very time they start."""
    return versions.where(F.col("is_current") | ~F.col(valid_from).eqNullSafe(F.col("valid_to")))


def scd2_history(df: DataFrame, keys: Sequence[str], order: Sequence[Column], tracked: Sequence[str],
                 valid_from: str) -> DataFrame:
    """Type 2 history: a row opens a new version when its tracked attributes
    change; each version is valid until the next one starts."""
    versions = ever_valid(with_validity(version_starts(df, keys, order, tracked), keys, order, valid_from), valid_from)
    return versions.select(*keys, F.col(valid_from).alias("valid_from"), "valid_to", *tracked, "is_current")
