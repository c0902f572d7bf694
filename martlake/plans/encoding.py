"""Model-ready codes of text attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.cleaning import clean_text
from martlake.operators.ranking import sorted_positions
from martlake.plans import star
from martlake.sources.readers import Tables

PRODUCT_ATTRIBUTES = ["brand_key", "category_key", "subcategory_key", "supplier_key", "unit_of_measure", "product_status"]
#: Attributes with more distinct values get one integer code instead of indicators.
MAX_INDICATORS = 10


def encode_attributes(rows: DataFrame, keys: list[str], attributes: list[str]) -> DataFrame:
    """``(keys, feature, value)``: indicators of attributes with up to
    ``MAX_INDICATORS`` values, sorted positions for those with more.

    A missing value becomes the attribute's commonest one, ``Unknown`` if there
    is none.  Values are counted before they are sorted, and never gathered.
    """
    long = rows.select(*keys, F.inline(F.array(*(
        F.struct(F.lit(a).alias("attribute"), clean_text(a).alias("text")) for a in attributes))))
    counts = long.groupBy("attribute", "text").count()
    common = counts.groupBy("attribute").agg(F.coalesce(
        F.min(F.when(F.col("text").isNotNull(), F.struct(-F.col("count"), "text")))["text"], F.lit("Unknown")).alias("common"))
    # one row per attribute
    values = counts.join(F.broadcast(common), "attribute").select(
        "attribute", F.coalesce("text", "common").alias("text")).distinct()
    placed = sorted_positions(values, "attribute", "text")
    few = placed.where(F.col("n_values") <= MAX_INDICATORS).groupBy("attribute").agg(
        F.sort_array(F.collect_list("text")).alias("indicators"))
    # at most MAX_INDICATORS values per attribute
    filled = long.join(F.broadcast(common), "attribute").withColumn("text", F.coalesce("text", "common")).join(
        F.broadcast(few), "attribute", "left")
    indicators = filled.where("indicators IS NOT NULL").select("*", F.explode("indicators").alias("one")).select(
        *keys, F.concat_ws("_", "attribute", "one").alias("feature"), (F.col("text") == F.col("one")).cast("int").alias("value"))
    codes = filled.where("indicators IS NULL").join(placed, ["attribute", "text"]).select(
        *keys, F.col("attribute").alias("feature"), F.col("position").cast("int").alias("value"))
    return indicators.unionByName(codes)


def encode_product_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of the attributes of every current product of both connectors."""
    products = star.current_products(Tables(spark, base_dir))
    return encode_attributes(products, ["retailer", "account_id", "connector_id", "product_key"], PRODUCT_ATTRIBUTES)
