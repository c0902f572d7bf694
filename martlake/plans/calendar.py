"""Calendar and retailer dimensions of the star."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.keys import hash_id
from martlake.plans import star
from martlake.plans.connectors import CONNECTORS
from martlake.sources.readers import Tables

# (month, day) of the fixed holidays flagged in the calendar
HOLIDAYS = [(1, 1), (7, 4), (12, 25)]


def week_number(d: Column) -> Column:
    """Week of the year with weeks starting on Sunday and week 1 holding
    January 1 (not ISO): 1 to 54."""
    return (F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1).cast("int")


def calendar_from(bounds: DataFrame, fiscal_start_month: int = 1) -> DataFrame:
    """One row per day between ``start`` and ``end`` of the one-row input."""
    days = bounds.select(F.explode(F.sequence("start", "end")).alias("date"))
    d = F.col("date")
    fiscal_shift = F.add_months(d, -(fiscal_start_month - 1))
    week_start = F.date_trunc("week", d).cast("date")
    holiday = reduce(lambda a, b: a | b, [(F.month(d) == m) & (F.dayofmonth(d) == dd) for m, dd in HOLIDAYS])
    return days.select(
        d,
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofyear(d).alias("day_of_year"),
        week_start.alias("week_start"),
        F.date_add(week_start, 6).alias("week_end"),
        week_number(d).alias("week_number"),
        F.trunc(d, "month").alias("month_start"),
        F.last_day(d).alias("month_end"),
        F.date_format(d, "yyyy-MM").alias("month_label"),
        F.concat(F.year(d).cast("string"), F.lit(" Q"), F.quarter(d).cast("string")).alias("quarter_label"),
        F.concat(F.year(d).cast("string"), F.lit("-W"), F.lpad(week_number(d).cast("string"), 2, "0")).alias("week_label"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        holiday.alias("is_holiday"),
        F.year(fiscal_shift).alias("fiscal_year"),
        F.quarter(fiscal_shift).alias("fiscal_quarter"),
        F.month(fiscal_shift).alias("fiscal_month"),
        (F.year(d) * 12 + F.month(d)).alias("month_index"),
    )


def calendar_dimension(spark: SparkSession, base_dir: str, fiscal_start_month: int = 1) -> DataFrame:
    """The calendar over the whole years spanned by the harmonized sales
    fact."""
    f = star.sales_fact(Tables(spark, base_dir))
    bounds = f.agg(F.trunc(F.min("date_key"), "year").alias("start"),
                   F.date_sub(F.add_months(F.trunc(F.max("date_key"), "year"), 12), 1).alias("end"))
    return calendar_from(bounds, fiscal_start_month)


def retailer_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per retailer and tenant seen in its sales feed, with the
    retailer key (hash of the retailer) and the tenant-level retailer id
    the facts carry."""
    t = Tables(spark, base_dir)
    frames = [t(c.sales).select("account_id", F.col("connector_id").cast("string")).distinct()
              .where(F.col("account_id").isNotNull()).withColumns(
                  {"retailer": F.lit(c.retailer), "source_table": F.lit(c.sales)}) for c in CONNECTORS]
    r = reduce(DataFrame.unionByName, frames)
    return r.select("retailer", "account_id", "connector_id", "source_table",
                    hash_id("retailer").alias("retailer_key"),
                    hash_id("account_id", "connector_id", "retailer").alias("retailer_id"))
