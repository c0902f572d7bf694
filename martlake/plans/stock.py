"""Stock as counted against what was sold."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.functions.keys import dec
from martlake.operators.dedupe import latest_per_key
from martlake.plans import star
from martlake.plans.connectors import CONNECTORS
from martlake.plans.loading import sales_keys, sales_order
from martlake.sources.readers import Tables

ITEM = ["retailer", "account_id", "connector_id", "store_key", "product_key"]


def stockout_periods(spark: SparkSession, base_dir: str, as_of: dt.date = star.AS_OF) -> DataFrame:
    """Periods in which a store had none of a product by its stock counts, with
    what it sold meanwhile: sales in such a period show that the count is wrong.

    Counts and sales of one product in one store form one time line, so each sale
    meets its period without a join over dates.
    """
    t = Tables(spark, base_dir)
    lines = []
    for c in CONNECTORS:
        item = [F.lit(c.retailer).alias("retailer"), *star.TENANT, F.col(c.store_key).alias("store_key"),
                F.col(c.product_key).alias("product_key")]
        # rows that tie in these orders have equal quantities
        counts = latest_per_key(star.inventory_feed_valid(t, c), star.inventory_keys(c), star.inventory_order(c),
                                tiebreak_all=False).where(F.col(c.on_hand_quantity).isNotNull())
        lines.append(counts.select(*item, F.col("report_date").alias("day"), (F.col(c.on_hand_quantity) <= 0).alias("out"),
                                   F.lit(None).cast("decimal(18,4)").alias("sold")))
        sales = latest_per_key(star.sales_feed_valid(t, c), sales_keys(c), sales_order(c), tiebreak_all=False)
        lines.append(sales.select(*item, F.col("end_date").alias("day"), F.lit(None).cast("boolean").alias("out"),
                                  F.col(c.sales_quantity).alias("sold")))
    events = reduce(DataFrame.unionByName, lines).where(F.col("day") < F.lit(as_of))
    # a count holds from its own day on, so it comes before that day's sales
    line = Window.partitionBy(*ITEM).orderBy("day", F.col("out").isNull())
    so_far = line.rowsBetween(Window.unboundedPreceding, 0)
    states = events.withColumns({
        "is_out": F.last("out", ignorenulls=True).over(so_far),
        "was_out": F.coalesce(F.last("out", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))})
    periods = states.withColumn("period", F.count_if(F.col("out") & ~F.col("was_out")).over(so_far)).where("period > 0")
    found = periods.groupBy(*ITEM, "period").agg(
        F.min(F.when(F.col("out"), F.col("day"))).alias("out_since"),
        F.min(F.when(~F.col("out"), F.col("day"))).alias("restocked_on"),
        F.count_if("out").alias("snapshots"), F.sum(F.when(F.col("is_out"), F.col("sold"))).alias("sold"))
    days = F.date_diff(F.coalesce("restocked_on", F.lit(as_of)), "out_since")
    return found.select(*ITEM, "out_since", "restocked_on", days.alias("days_out"), "snapshots",
                        dec(F.coalesce("sold", F.lit(0))).alias("units_sold"))
