"""Deduplication of append-only load logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], tiebreak_all: bool = True) -> DataFrame:
    """Keep one whole row per key: the first in ``order``.  The remaining
    columns are appended as tie-breakers so the choice never depends on
    partitioning; without ``tiebreak_all`` columns that nobody reads are not
    carried along.

    Rows are dealt out by key before they are sorted.  Otherwise each task would
    first sort its whole share of the input, though load logs hold few copies of
    a key.
    """
    order = list(order)
    if tiebreak_all:
        used = set(keys)
        order += [F.col(c).asc_nulls_last() for c in df.columns if c not in used]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.repartition(*keys).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def newest_value(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[Column],
                 alias: str | None = None) -> DataFrame:
    """Per non-NULL key, the first non-NULL ``value`` in ``order``, ties to the
    smallest value.  Values of different attributes may come from different
    rows, so each attribute is resolved on its own."""
    cond = F.col(value).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    w = Window.partitionBy(*keys).orderBy(*order, F.col(value).asc())
    return (
        df.where(cond)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*keys, F.col(value).alias(alias or value))
    )


def newest_first(date_col: str = "report_date", ts_col: str = "ingestion_timestamp") -> list[Column]:
    """Ascending sort key of 'latest date first, then latest load, NULLs
    last', for use inside ``min(struct(...))`` aggregates."""
    return [F.col(date_col).isNull(), -F.datediff(F.col(date_col), F.lit("1970-01-01")),
            F.col(ts_col).isNull(), -F.unix_micros(F.col(ts_col))]


def first_values(df: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Per key, for each column in ``values``, its first non-NULL value in
    the ascending ``order`` (ties to the smallest value), as one
    aggregate: ``min`` over a struct of (is NULL, order..., value).  The
    aggregate is combined map-side before the shuffle, so a hot key costs
    one partial row per task."""
    aggs = []
    for v in values:
        s = F.struct(F.col(v).isNull().alias("_null"), *[o.alias(f"_o{i}") for i, o in enumerate(order)],
                     F.col(v).alias("_v"))
        aggs.append(F.min(s).getField("_v").alias(v))
    return df.groupBy(*keys).agg(*aggs)


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Per key, the whole row first in the ascending ``order`` (remaining
    columns break ties), as one aggregate instead of a window."""
    rest = [c for c in df.columns if c not in keys]
    s = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in rest])
    return df.groupBy(*keys).agg(F.min(s).alias("_row")).select(*keys, *[F.col("_row").getField(c).alias(c)
                                                                       for c in rest])
