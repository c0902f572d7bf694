"""Lineage as node and edge tables: traversal, impact scoring, summary and
dependency extraction from transformation SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.session import cut_lineage

# Base weight of a change type (impact scoring).
CHANGE_WEIGHTS = {"schema": "0.80", "data": "0.60", "transformation": "0.70", "logic": "0.90", "deprecated": "0.50",
                  "added": "0.20", "removed": "0.90"}
CONSUMER_TYPES = ["report", "dashboard", "api"]


def trace(edges: DataFrame, roots: DataFrame, max_depth: int = 5, direction: str = "downstream",
          cut_every: int = 2) -> DataFrame:
    """Entities reachable from each root: direct neighbours at depth 0, theirs
    at 1 and so on, up to ``max_depth``.  A breadth-first frontier loop for
    all roots at once; each entity enters once per root at its shortest
    depth (anti join against the visited set), so cycles end the loop.
    Every ``cut_every`` levels the new frontier is checkpointed so the plan
    stays short however deep the traversal goes."""
    src, dst = ("src", "dst") if direction == "downstream" else ("dst", "src")
    e = edges.select(F.col(src).alias("_from"), F.col(dst).alias("_to")).distinct()
    r = roots.select(F.col("root_id"))
    frontier = r.select("root_id", F.col("root_id").alias("entity_id"), F.lit(-1).alias("depth"))
    visited = frontier.select("root_id", "entity_id")
    found = None
    for depth in range(max_depth + 1):
        step = (frontier.join(e, frontier.entity_id == e._from)
                .select("root_id", F.col("_to").alias("entity_id")).distinct()
                .join(visited, ["root_id", "entity_id"], "left_anti")
                .withColumn("depth", F.lit(depth)))
        if (depth + 1) % cut_every == 0:
            step = cut_lineage(step)
        found = step if found is None else found.unionByName(step)
        visited = visited.unionByName(step.select("root_id", "entity_id"))
        frontier = step
    return found


def impact(reach: DataFrame, nodes: DataFrame, change_type: str) -> DataFrame:
    """Score of a change on each root from its downstream reach."""
    base = F.lit(CHANGE_WEIGHTS[change_type]).cast("decimal(4,2)")
    typed = reach.join(nodes.select(F.col("node_id").alias("entity_id"), "node_type"), "entity_id", "left")
    g = typed.groupBy("root_id").agg(F.count(F.lit(1)).alias("affected"),
                                     F.count_if(F.col("node_type").isin(*CONSUMER_TYPES)).alias("_consumers"))
    bonus = (F.when(F.col("affected") > 20, F.lit("0.20")).when(F.col("affected") > 10, F.lit("0.10"))
             .when(F.col("affected") > 5, F.lit("0.05")).otherwise(F.lit("0.00"))).cast("decimal(4,2)")
    raw = base + bonus + (F.col("_consumers") * F.lit("0.10").cast("decimal(4,2)"))
    score = F.least(raw, F.lit("1.00").cast("decimal(4,2)")).cast("decimal(4,2)")
    level = (F.when(score >= 0.9, "critical").when(score >= 0.8, "high").when(score >= 0.5, "medium")
             .otherwise("low"))
    return g.select(F.col("root_id").alias("entity_id"), F.lit(change_type).alias("change_type"), "affected",
                    score.alias("score"), level.alias("level"))


def summary(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Counts of nodes by type, edges by type, and edges whose source node
    is unknown (anti join)."""
    n = nodes.groupBy(F.col("node_type").alias("type")).agg(F.count(F.lit(1)).alias("count")).withColumn(
        "kind", F.lit("node"))
    e = edges.groupBy(F.col("edge_type").alias("type")).agg(F.count(F.lit(1)).alias("count")).withColumn(
        "kind", F.lit("edge"))
    known = nodes.select(F.col("node_id").alias("src"), F.lit(True).alias("_known"))
    d = edges.join(known, "src", "left").groupBy(F.col("edge_type").alias("type")).agg(
        F.count_if(F.col("_known").isNull()).alias("count")).withColumn("kind", F.lit("dangling"))
    return n.unionByName(e).unionByName(d).select("kind", "type", "count")


REF = r"(?i)\bref\(\s*['\"]([^'\"]+)['\"]\s*\)"
SOURCE = r"(?i)\bsource\(\s*['\"]([^'\"]+)['\"]\s*,\s*['\"]([^'\"]+)['\"]\s*\)"


def extract_dependencies(models: DataFrame, name: str = "model", sql: str = "sql_text") -> DataFrame:
    """Edges from a table of (model, SQL text): ``ref('x')`` is a derived
    edge x -> model (confidence 0.9); ``source('a', 'b')`` a direct edge
    a.b -> model (0.95)."""
    refs = models.select(F.col(name).alias("dst"), F.explode(F.regexp_extract_all(sql, F.lit(REF), 1)).alias("src"))
    refs = refs.select("src", "dst", F.lit("derived").alias("edge_type"), F.lit(0.9).alias("confidence"))
    srcs = models.select(F.col(name).alias("dst"), F.regexp_extract_all(sql, F.lit(SOURCE), 1).alias("a"),
                         F.regexp_extract_all(sql, F.lit(SOURCE), 2).alias("b"))
    srcs = srcs.select("dst", F.explode(F.arrays_zip("a", "b")).alias("p")).select(
        F.concat_ws(".", "p.a", "p.b").alias("src"), "dst", F.lit("direct").alias("edge_type"),
        F.lit(0.95).alias("confidence"))
    return refs.unionByName(srcs).distinct()
