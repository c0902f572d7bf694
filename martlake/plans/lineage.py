"""Lineage of the order hierarchy: regions feed nations, nations feed
customers and customers feed orders.  The graph is built from the foreign
keys of the tables, so it grows with them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import lineage
from martlake.sources.readers import Tables


def graph(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): node ids 'region:<key>', 'nation:<key>', ...; an edge
    per child row whose parent key is not NULL, missing parents kept."""
    t = Tables(spark, base_dir)
    region, nation, customer, orders = t("region"), t("nation"), t("customer"), t("orders")

    def node(df, key, kind):
        return df.where(F.col(key).isNotNull()).select(
            F.concat(F.lit(kind + ":"), F.col(key).cast("string")).alias("node_id"), F.lit(kind).alias("node_type"))

    def edge(df, parent, pkind, child, ckind):
        return df.where(F.col(parent).isNotNull() & F.col(child).isNotNull()).select(
            F.concat(F.lit(pkind + ":"), F.col(parent).cast("string")).alias("src"),
            F.concat(F.lit(ckind + ":"), F.col(child).cast("string")).alias("dst"),
            F.lit(f"{pkind}_{ckind}").alias("edge_type"))

    nodes = reduce(DataFrame.unionByName, [node(region, "r_regionkey", "region"), node(nation, "n_nationkey", "nation"),
                                           node(customer, "c_custkey", "customer"), node(orders, "o_orderkey", "order")])
    edges = reduce(DataFrame.unionByName, [
        edge(nation, "n_regionkey", "region", "n_nationkey", "nation"),
        edge(customer, "c_nationkey", "nation", "c_custkey", "customer"),
        edge(orders, "o_custkey", "customer", "o_orderkey", "order")])
    return nodes, edges


def trace_lineage(spark: SparkSession, base_dir: str, max_depth: int = 5) -> DataFrame:
    nodes, edges = graph(spark, base_dir)
    roots = nodes.where(F.col("node_type") == "region").select(F.col("node_id").alias("root_id"))
    return lineage.trace(edges, roots, max_depth).select("root_id", "entity_id", F.col("depth").cast("int"))


def impact_analysis(spark: SparkSession, base_dir: str, change_type: str = "schema") -> DataFrame:
    nodes, edges = graph(spark, base_dir)
    roots = nodes.where(F.col("node_type") == "region").select(F.col("node_id").alias("root_id"))
    reach = lineage.trace(edges, roots, 5)
    scored = lineage.impact(reach, nodes, change_type)
    none = roots.join(scored.select(F.col("entity_id").alias("root_id")), "root_id", "left_anti").select(
        F.col("root_id").alias("entity_id"), F.lit(change_type).alias("change_type"), F.lit(0).cast("long").alias("affected"),
        F.lit(lineage.CHANGE_WEIGHTS[change_type]).cast("decimal(4,2)").alias("score"))
    none = none.withColumn("level", F.when(F.col("score") >= 0.9, "critical").when(F.col("score") >= 0.8, "high")
                           .when(F.col("score") >= 0.5, "medium").otherwise("low"))
    return scored.unionByName(none)


def lineage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    nodes, edges = graph(spark, base_dir)
    return lineage.summary(nodes, edges)
