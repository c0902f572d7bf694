"""Idempotent sinks for micro-batches.

``KeyedLog`` stores each micro-batch's rows under its batch id (a replayed
batch overwrites its own folder) and reads back the newest row per key, so
update-mode aggregates and re-decided rows end in exactly one final row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class KeyedLog:
    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        df = spark.read.parquet(self.path)
        w = Window.partitionBy(*self.keys).orderBy(F.col("_batch").desc())
        return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "_batch")
