"""Deliberate damage for exercising data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, StringType

from martlake.operators.masking import normal, row_key, uniform


def inject(df: DataFrame, seed: str = "defects", null_rate: float = 0.02, dup_rate: float = 0.01,
           noise_rate: float = 0.005, noise_scale: float = 5.0) -> DataFrame:
    """Set about ``null_rate`` of text cells to NULL, replace ``noise_rate`` of
    numeric cells by std x N(0, ``noise_scale``) and append copies of about
    ``dup_rate`` of the rows.  Draws hash (seed, row, column)."""
    key = row_key(df)
    d = df.withColumn("_key", key)
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType, IntegerType, LongType))]
    stds = df.agg(*[F.stddev_samp(c).alias(f"_sd_{c}") for c in numeric]) if numeric else None
    if stds is not None:
        d = d.crossJoin(F.broadcast(stds))
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = F.when(uniform(seed, F.col("_key"), f.name) < null_rate, F.lit(None).cast("string")).otherwise(c)
        elif f.name in numeric:
            noisy = (F.col(f"_sd_{f.name}") * normal(seed, F.col("_key"), "n" + f.name) * noise_scale)
            c = F.when(c.isNotNull() & (uniform(seed, F.col("_key"), "p" + f.name) < noise_rate),
                       noisy.cast(f.dataType)).otherwise(c)
        cols.append(c.alias(f.name))
    damaged = d.select(*cols, "_key")
    copies = damaged.where(uniform(seed, F.col("_key"), "dup") < dup_rate)
    return damaged.unionByName(copies).drop("_key")
