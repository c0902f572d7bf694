"""Mixing sources to target weights by Poisson replication.

A source that should make up more or less of the corpus gets a mean repetition
rate.  Each document draws its number of copies from a Poisson distribution of
that mean, by inverting the distribution at a hash of its content, so retries
and other partitionings give the same corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.joins import join_small
from martlake.session import cut_lineage

#: Without given weights, a source weighs its size to this power: below one,
#: small sources are repeated and large ones thinned.
TEMPERED = 0.7


def repetition_rates(documents: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``(source_key, rate)``: copies per document that give each source its
    share of a corpus as large as ``documents``.  With ``weights``, sources
    that are not named get none.  NULL sources form one source, ``''``."""
    sizes = documents.groupBy(F.coalesce("source", F.lit("")).alias("source_key")).agg(F.count("*").alias("n"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("n", F.lit(TEMPERED)))
    else:
        given = documents.sparkSession.createDataFrame(list(weights.items()), "source_key string, weight double")
        weighted = sizes.join(given, "source_key", "left").fillna(0.0, ["weight"])
    weighted = cut_lineage(weighted)
    total = weighted.agg(F.sum("n").alias("n"), F.sum("weight").alias("w")).first()
    per_weight = (total["n"] or 0) / (total["w"] or 1.0)
    return weighted.select("source_key", (F.col("weight") * per_weight / F.col("n")).alias("rate"))


def _cumulative(rate: Column) -> Column:
    """Poisson probabilities of at most 0, 1, 2, ... copies, far into the tail."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.array().cast("array<double>").alias("sums"), F.lit(0.0).alias("log_factorial"),
                     F.lit(0.0).alias("sum"))

    def add(state: Column, k: Column) -> Column:
        log_factorial = state["log_factorial"] + F.log(F.greatest(k, F.lit(1)).cast("double"))
        total = state["sum"] + F.exp(k * F.log(rate) - rate - log_factorial)
        return F.struct(F.concat(state["sums"], F.array(total)).alias("sums"), log_factorial.alias("log_factorial"),
                        total.alias("sum"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(0), last), start, add)["sums"]).otherwise(
        F.array(F.lit(1.0)))


def _uniform(seed: int, *columns: str | Column) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, seed: int = 17) -> DataFrame:
    """Copies of the rows of ``documents`` in random order, with ``copy`` (from 0).

    The draw depends on ``doc_id`` and ``text``, so repeated rows get the same
    number of copies.  An empty table stays empty.
    """
    rates = cut_lineage(repetition_rates(documents, weights).select("source_key", _cumulative(F.col("rate")).alias("sums")))
    rows = documents.select(F.struct("*").alias("_row"), F.coalesce("source", F.lit("")).alias("source_key"),
                            _uniform(seed, "doc_id", "text").alias("_u"))
    copies = F.size(F.filter("sums", lambda below: below < F.col("_u")))
    repeated = (join_small(rows, rates, ["source_key"], "inner").withColumn("_copies", copies).where("_copies > 0")
                .select("_row", "_u", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("copy")))
    place = F.xxhash64(F.lit(seed + 1), "_u", "copy")
    shuffled = repeated.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place")
    names = [c for c in documents.columns if c != "copy"]
    return shuffled.select(*(F.col("_row")[c].alias(c) for c in names), "copy")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus with its sources mixed to tempered weights."""
    return mix_sources(spark.read.parquet(f"{base_dir}/documents.parquet"))
