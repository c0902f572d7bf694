"""A table on shared storage whose state changes in one step.

Each change writes only the parts (say, months) it touches into a new folder,
then a small list of which folder holds which part, together with the
high-water mark of every feed read so far.  The change counts once that list is
complete; a job that stops before leaves the table as it was, and running it
again repeats the same change.  One job at a time may write a table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.operators.dedupe import latest_per_key

PART, CHANGE = "stored_part", "last_change"
KEPT, INSERTED, UPDATED = "kept", "inserted", "updated"


@dataclass(frozen=True)
class State:
    """``folders`` by part and ``marks`` by feed, of one version of a table.
    ``next_version`` is a number that no job has begun to write."""

    next_version: int = 1
    folders: Mapping[str, str] = field(default_factory=dict)
    marks: Mapping[str, dt.datetime] = field(default_factory=dict)


class StoredTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def state(self) -> State:
        """The newest complete version."""
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(f"{self.path}/versions")
        files = folder.getFileSystem(context._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return State()
        numbers = sorted((int(f.getPath().getName()) for f in files.listStatus(folder)), reverse=True)
        following = max(numbers, default=0) + 1
        for number in numbers:
            path = f"{self.path}/versions/{number}"
            if files.exists(context._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")):
                # one row per part and feed
                rows = self.spark.read.schema("part string, folder string, feed string, mark timestamp").parquet(path).collect()
                return State(following, {r["part"]: r["folder"] for r in rows if r["folder"]},
                             {r["feed"]: r["mark"] for r in rows if r["feed"]})
        return State(following)

    def read(self, state: State | None = None, parts: Sequence[str] | None = None) -> DataFrame | None:
        """The rows with ``PART`` and ``CHANGE``; None for a table without any."""
        held = (state or self.state()).folders
        chosen = [f"{self.path}/rows/{held[p]}/{PART}={p}" for p in (held if parts is None else parts) if p in held]
        if not chosen:
            return None
        rows = self.spark.read.option("basePath", f"{self.path}/rows").parquet(*chosen)
        return rows.withColumn(PART, F.col(PART).cast("string")).drop("run")

    def merge(self, batch: DataFrame, parts: Sequence[str], keys: Sequence[str], order: Sequence[Column],
              marks: Mapping[str, dt.datetime | None]) -> State:
        """Keep for each key the row first in ``order`` among the table and
        ``batch``, whose column ``PART`` takes only values of ``parts``, and
        advance the marks.  A key never changes its part.

        ``CHANGE`` tells of each row of these parts whether its key is new with
        this batch, was there with another row, or kept its row.
        """
        before = self.state()
        if parts:
            columns = [c for c in batch.columns if c != PART]
            old = self.read(before, parts)
            if old is None:
                merged = latest_per_key(batch, keys, order).withColumn(CHANGE, F.lit(INSERTED))
            else:
                rows = old.select(*columns, PART, F.lit(0).alias("_new")).unionByName(batch.withColumn("_new", F.lit(1)))
                key = Window.partitionBy(*keys)
                first = key.orderBy(*order, *(F.col(c).asc_nulls_last() for c in columns if c not in keys), "_new")
                merged = rows.withColumns({"_place": F.row_number().over(first), "_oldest": F.min("_new").over(key)}).where(
                    "_place = 1").withColumn(CHANGE, F.when(F.col("_new") == 0, KEPT).when(F.col("_oldest") == 0, UPDATED)
                                             .otherwise(INSERTED))
            return self.replace(before, merged.select(*columns, PART, CHANGE), parts, marks)
        return self.replace(before, None, parts, marks)

    def replace(self, before: State, rows: DataFrame | None, parts: Sequence[str],
                marks: Mapping[str, dt.datetime | None]) -> State:
        """Put ``rows`` in place of all rows of ``parts``, and advance the marks."""
        folders = dict(before.folders)
        if parts:
            run = f"run={uuid.uuid4().hex}"
            # rebalancing gathers small parts into one file and splits large ones over tasks
            rows.hint("rebalance", PART).write.partitionBy(PART).parquet(f"{self.path}/rows/{run}")
            folders |= dict.fromkeys(parts, run)
        after = State(before.next_version + 1, folders, {**before.marks, **{f: m for f, m in marks.items() if m}})
        listed = [(p, f, None, None) for p, f in after.folders.items()] + [(None, None, f, m) for f, m in after.marks.items()]
        (self.spark.createDataFrame(listed, "part string, folder string, feed string, mark timestamp").coalesce(1)
         .write.parquet(f"{self.path}/versions/{before.next_version}"))
        return after
