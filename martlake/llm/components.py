"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.joins import join_small
from martlake.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the
    smallest node of its component.

    Large-star and small-star steps alternate until nothing changes, which
    takes a logarithmic number of passes.  Each needs only the smallest
    neighbour per node, so neighbours are never gathered.  Self-links and
    repeated links are ignored.
    """
    def lowest(edges: DataFrame) -> DataFrame:
        return cut_lineage(edges.groupBy("a").agg(F.min("b").alias("m")))

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (join_small(both, lowest(both), ["a"], "inner").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        large = cut_lineage(large)
        least = lowest(large)
        moved = join_small(large, least, ["a"], "inner").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(moved.unionAll(least.select("a", F.col("m").alias("b"))).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
