"""Sales against what was known at an earlier time: master data of the day of
the sale, and monthly figures as they stood when the month was closed."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.functions.cleaning import clean_text, normalize_key
from martlake.functions.keys import dec, hash_id, month_start
from martlake.operators.dedupe import latest_per_key
from martlake.plans import star
from martlake.plans.connectors import CONNECTORS
from martlake.plans.loading import sales_keys
from martlake.sources.readers import Tables

ATTRIBUTES = ["product_name", "brand_key", "category_key", "supplier_key", "pack_size", "product_status"]
#: Days after the end of a month in which late data still count for its close.
LATE_DAYS = 3


def daily_versions(t: Tables) -> DataFrame:
    """``(retailer, product_id, valid_from, valid_to, known_at, ATTRIBUTES)``:
    the newest master row of each product at the end of every day on which one
    was loaded, valid until the next such day."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [star.product_master_rows(t, c) for c in CONNECTORS])
    rows = rows.withColumn("product_key", normalize_key("product_key")).where(
        "account_id IS NOT NULL AND connector_id IS NOT NULL AND product_key IS NOT NULL AND ingestion_timestamp IS NOT NULL")
    product = hash_id(F.col("account_id"), F.col("connector_id"), clean_text("product_key"))
    dated = rows.select("retailer", product.alias("product_id"), F.to_date("ingestion_timestamp").alias("valid_from"),
                        F.col("ingestion_timestamp").alias("known_at"), "report_date", *ATTRIBUTES)
    key = ["retailer", "product_id"]
    newest = latest_per_key(dated, [*key, "valid_from"],
                            [F.col("known_at").desc(), F.col("report_date").desc_nulls_last(),
                             *(F.col(a).asc_nulls_last() for a in ATTRIBUTES)])
    return newest.drop("report_date").withColumn(
        "valid_to", F.lead("valid_from").over(Window.partitionBy(*key).orderBy("valid_from")))


def attach_as_of(facts: DataFrame, versions: DataFrame, keys: list[str], date: str, first: dt.date,
                 last: dt.date) -> DataFrame:
    """Every row of ``facts`` with the version valid on its ``date``, if any.

    Versions are laid out by calendar year and joined on key and year, so a fact
    row meets only the versions of its own year, and a plain equi-join lets
    adaptive execution broadcast small masters or split a hot key.  Dates of
    ``facts`` lie between ``first`` and ``last``.
    """
    start = F.greatest(F.year("valid_from"), F.lit(first.year))
    end = F.least(F.year(F.coalesce(F.date_sub("valid_to", 1), F.lit(last))), F.lit(last.year))
    by_year = versions.where(start <= end).withColumn("_year", F.explode(F.sequence(start, end)))
    f, v = facts.withColumn("_year", F.year(date)).alias("f"), by_year.alias("v")
    same = reduce(lambda a, b: a & b, [F.col(f"f.{k}") == F.col(f"v.{k}") for k in [*keys, "_year"]])
    valid = (F.col(f"f.{date}") >= F.col("v.valid_from")) & (
        F.col("v.valid_to").isNull() | (F.col(f"f.{date}") < F.col("v.valid_to")))
    added = [c for c in versions.columns if c not in (*keys, "valid_from", "valid_to")]
    return f.join(v, same & valid, "left").select(*(f"f.{c}" for c in facts.columns), *(f"v.{c}" for c in added))


def sales_as_was(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale with the product attributes known at the end of its day, so
    that later master changes never rewrite past reports."""
    t = Tables(spark, base_dir)
    sales = star.sales_fact(t).select("retailer", "sales_id", "product_id", "date_key", "sales_amount", "sales_quantity")
    last = star.AS_OF - dt.timedelta(days=1)
    return attach_as_of(sales, daily_versions(t), ["retailer", "product_id"], "date_key",
                        dt.date(star.AS_OF.year - 9, 1, 1), last)


def restated_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales as known when the month was closed against the final
    figures, with the late and corrected rows behind the change.

    Each feed is read, dealt out by sale and sorted once: a sale keeps the newest
    of its rows, and the newest of those loaded before its month closed.
    """
    t = Tables(spark, base_dir)
    frames = []
    for c in CONNECTORS:
        keys = sales_keys(c)
        closes = F.date_add(F.last_day("end_date"), LATE_DAYS + 1).cast("timestamp")
        # the largest is the first in the order of current sales
        row = F.struct("report_date", "ingestion_timestamp", F.col(c.sales_amount).alias("amount"),
                       F.col(c.sales_quantity).alias("quantity"))
        feed = star.sales_feed_valid(t, c).where(star.date_window("end_date")).repartition(*keys)
        sales = feed.groupBy(*keys).agg(F.max(row).alias("final"),
                                        F.max(F.when(F.col("ingestion_timestamp") < closes, row)).alias("closed"))
        known = F.col("closed").isNotNull()
        frames.append(sales.select(
            F.lit(c.retailer).alias("retailer"), month_start("end_date").alias("month"), known.alias("was_known"),
            *(F.coalesce(f"final.{m}", F.lit(0)).alias(f"final_{m}") for m in ("amount", "quantity")),
            *(F.when(known, F.coalesce(f"closed.{m}", F.lit(0))).alias(f"closed_{m}") for m in ("amount", "quantity"))))
    changed = F.col("was_known") & ((F.col("closed_amount") != F.col("final_amount"))
                                    | (F.col("closed_quantity") != F.col("final_quantity")))
    sums = frames[0].unionByName(frames[1]).groupBy("retailer", "month").agg(
        *(dec(F.coalesce(F.sum(c), F.lit(0))).alias(c)
          for c in ("closed_amount", "final_amount", "closed_quantity", "final_quantity")),
        F.count_if(~F.col("was_known")).alias("late_rows"), F.count_if(changed).alias("corrected_rows"))
    return sums.select("retailer", "month", "closed_amount", "final_amount",
                       dec(F.col("final_amount") - F.col("closed_amount")).alias("restated_amount"),
                       "closed_quantity", "final_quantity", "late_rows", "corrected_rows")
