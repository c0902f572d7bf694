"""Exact global ranks and quantiles without a single-partition window.

A window ordered over a whole column (or a few big groups) runs in one task.
Instead, values are first counted (one row per distinct value, so a value
repeated a billion times is one row), split into ranges by approximate
quantiles, ranked inside each range in parallel, and shifted by the counts
of the ranges before it.  Only the per-range totals (groups x buckets rows)
pass through a small window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import cut_lineage

BUCKETS = 64


def value_positions(df: DataFrame, by: Sequence[str], value: str, descending: bool = False,
                    buckets: int = BUCKETS) -> DataFrame:
    """One row per (group, distinct non-NULL value): ``cnt`` rows with that
    value, ``before`` rows ordered strictly before it in the group (smaller
    values, or larger when ``descending``) and ``n`` rows in the group."""
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("cnt"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*by).agg(
        F.percentile_approx(value, probs, 10000).alias("_bounds"),
        F.sum("cnt").alias("n"),
    )
    cmp = (lambda b: b > F.col(value)) if descending else (lambda b: b < F.col(value))
    bucketed = (counts.join(bounds, by) if by else counts.crossJoin(bounds)).withColumn(
        "_bucket", F.size(F.filter("_bounds", cmp))).drop("_bounds")
    totals = bucketed.groupBy(*by, "_bucket").agg(F.sum("cnt").alias("_bcnt"))
    w_off = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_bcnt").over(w_off), F.lit(0))).drop("_bcnt")
    ordered = F.col(value).desc() if descending else F.col(value).asc()
    w_in = Window.partitionBy(*by, "_bucket").orderBy(ordered).rowsBetween(Window.unboundedPreceding, -1)
    return (
        bucketed.join(offsets, by + ["_bucket"])
        .withColumn("before", F.col("_off") + F.coalesce(F.sum("cnt").over(w_in), F.lit(0)))
        .drop("_off", "_bucket")
    )


def sorted_positions(values: DataFrame, group: str, value: str) -> DataFrame:
    """``values``, distinct pairs of ``group`` and ``value`` of any sortable
    type, with the 0-based ``position`` in the group and its ``n_values``.

    The pairs are range-partitioned and numbered where they lie; the result is
    stored before it is used twice, as another run could draw other ranges."""
    spread = values.repartitionByRange(group, value).sortWithinPartitions(group, value)
    placed = cut_lineage(spread.withColumn("_id", F.monotonically_increasing_id()))
    part, within = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition, then one per group
    parts = placed.groupBy(part.alias("_part")).count().select(
        "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    ranked = placed.withColumn("_part", part).join(parts, "_part").withColumn("_place", F.col("_before") + within)
    groups = ranked.groupBy(group).agg(F.min("_place").alias("_first"), F.count("*").alias("n_values"))
    return ranked.join(groups, group).select(group, value, (F.col("_place") - F.col("_first")).alias("position"), "n_values")


def rank_desc(df: DataFrame, by: Sequence[str], value: str, rank_col: str = "rank",
              count_col: str | None = None) -> DataFrame:
    """Rank with gaps, largest first: 1 + rows of the group with a strictly
    larger value.  Rows with a NULL value get a NULL rank.  ``count_col``
    adds the group's non-NULL row count."""
    by = list(by)
    pos = value_positions(df, by, value, descending=True).select(
        *by, value, (F.col("before") + 1).cast("int").alias(rank_col), F.col("n").alias("__n"))
    out = df.join(pos, by + [value], "left")
    if count_col:
        out = out.withColumn(count_col, F.col("__n"))
    return out.drop("__n")


def average_ranks(df: DataFrame, by: Sequence[str], value: str, rank_col: str = "avg_rank") -> DataFrame:
    """Ascending 1-based ranks where ties share the mean rank."""
    by = list(by)
    pos = value_positions(df, by, value).select(
        *by, value, (F.col("before") + (F.col("cnt") + 1) / 2.0).alias(rank_col))
    return df.join(pos, by + [value], "left")


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Quantiles with linear interpolation between closest ranks (the
    default of numpy and pandas): one row per group with ``n`` and a column
    ``q_<i>`` per probability."""
    by = list(by)
    pos = value_positions(df, by, value)
    spark = df.sparkSession
    wanted = spark.createDataFrame([(i, float(p)) for i, p in enumerate(probs)], "qi int, p double")
    groups = pos.select(*by, "n").distinct()
    targets = (
        groups.crossJoin(F.broadcast(wanted))
        .withColumn("h", (F.col("n") - 1) * F.col("p"))
        .withColumn("lo", F.floor("h"))
        .withColumn("hi", F.ceil("h"))
    )
    # each target needs the values at 0-based positions lo and hi; a value
    # covers positions [before, before + cnt)
    ends = targets.select(*by, "qi", "h", "lo", "hi", "n")
    joined = pos.select(*by, value, "before", "cnt").join(
        ends, by, "inner").where(
        ((F.col("lo") >= F.col("before")) & (F.col("lo") < F.col("before") + F.col("cnt")))
        | ((F.col("hi") >= F.col("before")) & (F.col("hi") < F.col("before") + F.col("cnt")))
    ) if by else pos.select(value, "before", "cnt").crossJoin(F.broadcast(ends)).where(
        ((F.col("lo") >= F.col("before")) & (F.col("lo") < F.col("before") + F.col("cnt")))
        | ((F.col("hi") >= F.col("before")) & (F.col("hi") < F.col("before") + F.col("cnt")))
    )
    covers_lo = (F.col("lo") >= F.col("before")) & (F.col("lo") < F.col("before") + F.col("cnt"))
    covers_hi = (F.col("hi") >= F.col("before")) & (F.col("hi") < F.col("before") + F.col("cnt"))
    per_q = joined.groupBy(*by, "qi", "h", "lo", "n").agg(
        F.max(F.when(covers_lo, F.col(value).cast("double"))).alias("v_lo"),
        F.max(F.when(covers_hi, F.col(value).cast("double"))).alias("v_hi"),
    ).withColumn("q", F.col("v_lo") + (F.col("h") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo")))
    wide = per_q.groupBy(*by, "n").pivot("qi", list(range(len(probs)))).agg(F.first("q"))
    return wide.select(*by, "n", *[F.col(str(i)).alias(f"q_{i}") for i in range(len(probs))])


def cumulative(counts: DataFrame, by: Sequence[str], value: str, cols: Sequence[str], descending: bool = False,
               buckets: int = BUCKETS) -> DataFrame:
    """Running sums over distinct values without a per-group window.

    ``counts`` has one row per (group, value) with additive columns ``cols``.
    Adds ``before_<c>`` (sum over values strictly earlier in the order) and
    ``total_<c>`` (group total) for each column."""
    by = list(by)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*by).agg(F.percentile_approx(value, probs, 10000).alias("_bounds"),
                                     *[F.sum(c).alias(f"total_{c}") for c in cols])
    cmp = (lambda b: b > F.col(value)) if descending else (lambda b: b < F.col(value))
    bucketed = (counts.join(bounds, by) if by else counts.crossJoin(bounds)).withColumn(
        "_bucket", F.size(F.filter("_bounds", cmp))).drop("_bounds")
    totals = bucketed.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(f"_b_{c}") for c in cols])
    w_off = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket", *[F.coalesce(F.sum(f"_b_{c}").over(w_off), F.lit(0)).alias(f"_o_{c}")
                                              for c in cols])
    ordered = F.col(value).desc() if descending else F.col(value).asc()
    w_in = Window.partitionBy(*by, "_bucket").orderBy(ordered).rowsBetween(Window.unboundedPreceding, -1)
    out = bucketed.join(offsets, by + ["_bucket"])
    return out.select(*[c for c in bucketed.columns if c != "_bucket"], *[
        (F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(w_in), F.lit(0))).alias(f"before_{c}") for c in cols])


def two_sample_ks(df: DataFrame, by: Sequence[str], value: str, side: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic per group: ``side`` is 1 for
    the first sample and 0 for the second.  Empirical distribution functions
    are evaluated after all equal values.  Returns group, n, m and d, which is
    NULL when a side is empty."""
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(
        F.count_if(F.col(side) == 1).alias("a"), F.count_if(F.col(side) == 0).alias("b"))
    c = cumulative(counts, by, value, ["a", "b"])
    gap = F.abs(F.try_divide(F.col("before_a") + F.col("a"), "total_a")
                - F.try_divide(F.col("before_b") + F.col("b"), "total_b"))
    return c.groupBy(*by).agg(F.first("total_a").alias("n"), F.first("total_b").alias("m"), F.max(gap).alias("d"))
