"""Business measures over the star: sales, promotion, inventory, distinct
counts, weekly averages, weeks of supply, named periods and slices.

Each fact is aggregated on its own before anything is combined; sales and
inventory are never joined row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.keys import dec, month_start, plus0, minus0, ratio4, safe_ratio
from martlake.functions.stats import correlation
from martlake.plans import star
from martlake.plans.connectors import GROCERY
from martlake.session import cut_lineage
from martlake.sources.readers import Tables


def sales_measures(df: DataFrame, by: list) -> DataFrame:
    """Sales Amount, Sales Quantity and Average Selling Price (a ratio of
    sums, not an average of ratios)."""
    return df.groupBy(*by).agg(
        dec(F.sum("sales_amount")).alias("sales_amount"),
        dec(F.sum("sales_quantity")).alias("sales_quantity"),
    ).withColumn("avg_selling_price", ratio4("sales_amount", "sales_quantity"))


def monthly_sales_by_category_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales amount, units and average selling price by retailer,
    product category and store region.  Sales are summed per product and store
    before they meet the dimensions."""
    t = Tables(spark, base_dir)
    sums = _month(star.sales_fact(t)).groupBy("retailer", "month", "product_id", "store_id").agg(
        F.sum("sales_amount").alias("sales_amount"), F.sum("sales_quantity").alias("sales_quantity"))
    w = star.widen(sums, star.product_dim(t), star.store_dim(t))
    return sales_measures(w, ["retailer", "month", "category", "region"])


def _month(df: DataFrame, col: str = "date_key") -> DataFrame:
    return df.withColumn("month", month_start(col))


def promotion_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grocery regular and promotional sales by month and category, with
    totals recomputed from the parts and the promotional share."""
    t = Tables(spark, base_dir)
    p = star.product_dim(t, [GROCERY]).select("product_id", "category")
    f = _month(star.grocery_fact(t)).join(p, "product_id", "left")
    agg = f.groupBy("month", "category").agg(
        *[dec(F.sum(c)).alias(c) for c in ("regular_amount", "regular_quantity", "promotional_amount",
                                           "promotional_quantity")])
    return agg.withColumns({
        "total_amount": dec(plus0(F.col("regular_amount"), F.col("promotional_amount"))),
        "total_quantity": dec(plus0(F.col("regular_quantity"), F.col("promotional_quantity"))),
    }).withColumn("promotional_pct", safe_ratio("promotional_amount", "total_amount"))


def _distinct_with_null(c: str):
    """DISTINCTCOUNT semantics: a NULL counts as one more value."""
    return (F.countDistinct(c) + F.max(F.col(c).isNull().cast("int"))).cast("long")


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    frames = []
    for name, fact in (("sales", star.sales_fact(t)), ("inventory", star.inventory_fact(t))):
        frames.append(_month(fact).groupBy("retailer", "month").agg(
            F.count(F.lit(1)).alias("record_count"),
            _distinct_with_null("product_id").alias("product_count"),
            _distinct_with_null("store_id").alias("store_count"),
        ).withColumn("fact", F.lit(name)))
    return frames[0].unionByName(frames[1]).select("fact", "retailer", "month", "record_count", "product_count",
                                                   "store_count")


def inventory_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inventory sums (plain sums across snapshot dates) and ratios by
    retailer, month and category."""
    t = Tables(spark, base_dir)
    f = star.with_category(_month(star.inventory_fact(t, keep_allocated=True)), t)
    agg = f.groupBy("retailer", "month", "category").agg(
        *[dec(F.sum(c)).alias(c) for c in ("on_hand_quantity", "on_hand_amount", "on_order_quantity",
                                           "on_order_amount")],
        dec(F.sum("allocated_quantity")).alias("allocated_quantity"),
    )
    return agg.withColumns({
        "total_value": dec(plus0(F.col("on_hand_amount"), F.col("on_order_amount"))),
        "available_for_sale": dec(minus0(F.col("on_hand_quantity"), F.col("allocated_quantity"))),
        "utilization": safe_ratio("allocated_quantity", "on_hand_quantity"),
        "average_value": safe_ratio("on_hand_amount", "on_hand_quantity"),
    })


def _weeks_in_month(month_col: str = "month"):
    return F.dayofmonth(F.last_day(F.col(month_col))) / 7.0


def weekly_average_on_hand(spark: SparkSession, base_dir: str) -> DataFrame:
    """On-hand sum over the calendar days of the month, per week.  The divisor
    counts calendar days, so daily snapshots weigh seven times a weekly one."""
    t = Tables(spark, base_dir)
    f = star.with_region(_month(star.inventory_fact(t)), t)
    agg = f.groupBy("retailer", "region", "month").agg(
        F.sum("on_hand_quantity").cast("double").alias("q"), F.sum("on_hand_amount").cast("double").alias("a"))
    return agg.select("retailer", "region", "month",
                      (F.col("q") / _weeks_in_month()).alias("weekly_avg_on_hand_quantity"),
                      (F.col("a") / _weeks_in_month()).alias("weekly_avg_on_hand_amount"))


def weeks_of_supply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly average on hand over weekly unit sales of the 28 days ending on
    the month's last day.  A 28-day window never spans two months' ends, so
    each sales day belongs to at most the window of its own month and the
    range join reduces to a filter plus an equi-join of two small
    aggregates."""
    t = Tables(spark, base_dir)
    products = cut_lineage(star.product_dim(t))
    inv = star.with_category(_month(star.inventory_fact(t)), t, products=products)
    inv_agg = inv.groupBy("retailer", "category", "month").agg(
        (F.sum("on_hand_quantity").cast("double") / _weeks_in_month()).alias("avg_on_hand"))
    sales = star.with_category(_month(star.sales_fact(t)), t, products=products)
    in_window = F.col("date_key") >= F.date_sub(F.last_day("date_key"), 27)
    sales_agg = sales.where(in_window).groupBy("retailer", "category", "month").agg(
        F.sum("sales_quantity").cast("double").alias("units_28d"))
    j = inv_agg.join(sales_agg, [inv_agg.retailer == sales_agg.retailer,
                                 inv_agg.category.eqNullSafe(sales_agg.category),
                                 inv_agg.month == sales_agg.month], "left")
    return j.select(
        inv_agg.retailer, inv_agg.category, inv_agg.month, "avg_on_hand", "units_28d",
        F.try_divide(F.col("avg_on_hand"), F.col("units_28d") / 4.0).alias("weeks_of_supply"),
    )


def named_periods(as_of: dt.date) -> list[tuple[str, dt.date, dt.date]]:
    """The overlapping periods reported by ``period_sales``."""
    week_start = as_of - dt.timedelta(days=as_of.weekday())
    last_sunday = week_start - dt.timedelta(days=1)
    return [
        ("rolling_30", as_of - dt.timedelta(days=29), as_of),
        ("rolling_60", as_of - dt.timedelta(days=59), as_of),
        ("rolling_90", as_of - dt.timedelta(days=89), as_of),
        ("month_to_date", as_of.replace(day=1), as_of),
        ("year_to_date", as_of.replace(month=1, day=1), as_of),
        ("last_4_weeks", last_sunday - dt.timedelta(days=27), last_sunday),
        ("last_52_weeks", last_sunday - dt.timedelta(days=363), last_sunday),
    ]


def period_sales(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2024, 12, 15)) -> DataFrame:
    """Sales per retailer for overlapping named periods.  The fact is first
    reduced to one row per retailer and day, then joined to the handful of
    period rows (a broadcast range join over a fixed-size table)."""
    t = Tables(spark, base_dir)
    periods = named_periods(as_of)
    lo = min(p[1] for p in periods)
    daily = (star.sales_fact(t).where((F.col("date_key") >= F.lit(lo)) & (F.col("date_key") <= F.lit(as_of)))
             .groupBy("retailer", "date_key")
             .agg(F.sum("sales_amount").alias("a"), F.sum("sales_quantity").alias("q")))
    p = spark.createDataFrame(periods, "period string, start_date date, end_date date")
    j = daily.join(F.broadcast(p), (daily.date_key >= p.start_date) & (daily.date_key <= p.end_date))
    return j.groupBy("retailer", "period", "start_date", "end_date").agg(
        dec(F.sum("a")).alias("sales_amount"), dec(F.sum("q")).alias("sales_quantity"))


def time_period_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 25 named relative periods for the as-of date of the data: the day
    after the newest sales date of the harmonized fact."""
    t = Tables(spark, base_dir)
    a = star.sales_fact(t).agg(F.date_add(F.max("date_key"), 1).alias("as_of"))
    return relative_periods(a)


def relative_periods(as_of_row: DataFrame) -> DataFrame:
    """Relative period rows for each ``as_of`` in the input: Monday-based
    weeks, 364-day same-week-last-year and unclamped 'last ... to date'."""
    d = F.col("as_of")
    ws = F.date_trunc("week", d).cast("date")
    ms = F.trunc(d, "month")
    ys = F.trunc(d, "year")
    qs = F.trunc(d, "quarter")
    lm = F.add_months(ms, -1)
    lq = F.add_months(qs, -3)
    ly = F.add_months(ys, -12)
    dom = F.dayofmonth(d) - 1

    def p(key, name, start, end, ptype, category):
        return F.struct(F.lit(key).alias("period_key"), F.lit(name).alias("period_name"),
                        start.alias("start_date"), end.alias("end_date"), F.lit(ptype).alias("period_type"),
                        F.lit(category).alias("category"))

    def weeks(n):
        return p(0, f"Last {n} Weeks", F.date_sub(ws, 7 * n), F.date_sub(ws, 1), "Week", "Rolling Weeks")

    specs = [
        p(1, "Current Week", ws, F.date_add(ws, 6), "Week", "Current"),
        p(2, "Last Week", F.date_sub(ws, 7), F.date_sub(ws, 1), "Week", "Previous"),
        weeks(2), weeks(4), weeks(13), weeks(26), weeks(52),
        p(8, "Current Year", ys, F.date_sub(F.add_months(ys, 12), 1), "Year", "Current"),
        p(9, "Last Year", ly, F.date_sub(ys, 1), "Year", "Previous"),
        p(10, "Last Week to Date", F.date_sub(ws, 7), F.date_sub(d, 7), "Week", "To Date"),
        p(11, "Same Week Last Year", F.date_sub(ws, 364), F.date_sub(ws, 358), "Week", "Comparison"),
        p(12, "Same Week Last Year to Date", F.date_sub(ws, 364), F.date_sub(d, 364), "Week", "Comparison"),
        p(13, "Last Year to Date", ly, F.add_months(d, -12), "Year", "To Date"),
        p(14, "Year to Date", ys, d, "Year", "To Date"),
        p(15, "Month to Date", ms, d, "Month", "To Date"),
        p(16, "Week to Date", ws, d, "Week", "To Date"),
        p(17, "Last Month", lm, F.date_sub(ms, 1), "Month", "Previous"),
        p(18, "Last Month to Date", lm, F.date_add(lm, dom), "Month", "To Date"),
        p(19, "Current Month", ms, F.last_day(d), "Month", "Current"),
        p(20, "Rolling 30 Days", F.date_sub(d, 29), d, "Day", "Rolling Days"),
        p(21, "Rolling 60 Days", F.date_sub(d, 59), d, "Day", "Rolling Days"),
        p(22, "Rolling 90 Days", F.date_sub(d, 89), d, "Day", "Rolling Days"),
        p(23, "Current Quarter", qs, F.date_sub(F.add_months(qs, 3), 1), "Quarter", "Current"),
        p(24, "Last Quarter", lq, F.date_sub(qs, 1), "Quarter", "Previous"),
        p(25, "Quarter to Date", qs, d, "Quarter", "To Date"),
    ]
    out = as_of_row.select("as_of", F.inline(F.array(*specs)))
    keys = F.when(F.col("period_key") == 0, F.lit(None)).otherwise(F.col("period_key"))
    order = ["Current Week", "Last Week", "Last 2 Weeks", "Last 4 Weeks", "Last 13 Weeks", "Last 26 Weeks",
             "Last 52 Weeks"]
    fixed = F.coalesce(keys, F.array_position(F.array(*[F.lit(x) for x in order]), F.col("period_name")))
    return out.select(
        fixed.cast("int").alias("period_key"), "period_name", "start_date", "end_date",
        (F.datediff("end_date", "start_date") + 1).alias("day_count"), "period_type", "category",
        ((F.col("as_of") >= F.col("start_date")) & (F.col("as_of") <= F.col("end_date"))).alias("is_current"),
        "as_of")


def sales_inventory_slice(spark: SparkSession, base_dir: str, month: dt.date = dt.date(2024, 12, 1),
                          excluded_region: str = "CENTRAL") -> DataFrame:
    """Sales and inventory side by side for one month, the same dimension
    filter applied to both facts.  Each fact is aggregated alone; the two
    small results are merged by grouping their union, which matches NULL
    group values to each other (a null-safe full join without a join)."""
    t = Tables(spark, base_dir)
    end = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    in_month = (F.col("date_key") >= F.lit(month)) & (F.col("date_key") < F.lit(end))
    region_ok = F.col("region").isNull() | (F.col("region") != excluded_region)
    products, stores = cut_lineage(star.product_dim(t)), cut_lineage(star.store_dim(t))

    def sliced(fact):
        f = star.with_region(star.with_category(fact.where(in_month), t, products=products), t, stores=stores)
        return f.where(region_ok)

    s = sliced(star.sales_fact(t)).groupBy("retailer", "category", "region").agg(
        dec(F.sum("sales_amount")).alias("sales_amount"), dec(F.sum("sales_quantity")).alias("sales_quantity"))
    i = sliced(star.inventory_fact(t)).groupBy("retailer", "category", "region").agg(
        dec(F.sum("on_hand_quantity")).alias("on_hand_quantity"),
        dec(F.sum("on_hand_amount")).alias("on_hand_amount"))
    u = s.unionByName(i, allowMissingColumns=True)
    measures = ["sales_amount", "sales_quantity", "on_hand_quantity", "on_hand_amount"]
    return u.groupBy("retailer", "category", "region").agg(*[F.max(m).alias(m) for m in measures])


def category_month_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _month(star.widened(Tables(spark, base_dir)))
    return w.groupBy("retailer", "month", "category").agg(
        dec(F.sum("sales_amount")).alias("total_amount"),
        F.avg(F.col("sales_amount").cast("double")).alias("avg_amount"),
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("product_id").alias("product_count"),
        F.min("sales_amount").alias("min_amount"),
        F.max("sales_amount").alias("max_amount"),
    )


def _yearly(fact: DataFrame, by: list) -> DataFrame:
    return fact.groupBy(*by, F.year("date_key").alias("year")).agg(F.sum("sales_amount").alias("amount"))


def category_cagr(spark: SparkSession, base_dir: str) -> DataFrame:
    """(last / first) ^ (1 / (last year - first year)) - 1 of yearly sales."""
    t = Tables(spark, base_dir)
    y = _yearly(star.with_category(star.sales_fact(t), t), ["retailer", "category"])
    agg = y.groupBy("retailer", "category").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by(F.col("amount").cast("double"), "year").alias("first_amount"),
        F.max_by(F.col("amount").cast("double"), "year").alias("last_amount"))
    ok = (F.col("last_year") > F.col("first_year")) & (F.col("first_amount") > 0) & (F.col("last_amount") > 0)
    return agg.withColumn("cagr", F.when(ok, F.pow(F.col("last_amount") / F.col("first_amount"),
                                                   1.0 / (F.col("last_year") - F.col("first_year"))) - 1))


def sales_npv(spark: SparkSession, base_dir: str, rate: float = 0.1, base_year: int = 2023) -> DataFrame:
    """Net present value of yearly sales per retailer."""
    y = _yearly(star.sales_fact(Tables(spark, base_dir)), ["retailer"])
    disc = F.col("amount").cast("double") / F.pow(F.lit(1.0 + rate), F.col("year") - base_year)
    return y.groupBy("retailer").agg(F.count(F.lit(1)).cast("int").alias("years_count"), F.sum(disc).alias("npv"))


def conditional_sales(spark: SparkSession, base_dir: str, categories=("BEVERAGES", "SNACKS"),
                      bulk_quantity: int = 10, discontinued_rate: float = 0.5) -> DataFrame:
    """Monthly sales with row conditions: a category list, bulk lines, and a
    rate from the product dimension (discontinued products count half)."""
    w = _month(star.widened(Tables(spark, base_dir), extra=("product_status",)))
    zero = F.lit(0).cast("decimal(18,4)")
    rate = F.when(F.col("product_status") == "DISCONTINUED", F.lit(discontinued_rate).cast("decimal(3,2)")) \
        .otherwise(F.lit(1).cast("decimal(3,2)"))
    return w.groupBy("retailer", "month").agg(
        dec(F.sum("sales_amount")).alias("total_amount"),
        dec(F.coalesce(F.sum(F.when(F.col("category").isin(*categories), F.col("sales_amount"))), zero))
        .alias("listed_amount"),
        dec(F.coalesce(F.sum(F.when(F.col("sales_quantity") >= bulk_quantity, F.col("sales_amount"))), zero))
        .alias("bulk_amount"),
        dec(F.sum(F.col("sales_amount") * rate)).alias("weighted_amount"),
    )


def sales_by_date_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """One measure under three date roles, from one scan of the cleaned layer."""
    c = star.clean_sales(Tables(spark, base_dir))
    roles = F.array(
        F.struct(F.lit("begin").alias("role"), F.col("begin_date").alias("d")),
        F.struct(F.lit("end").alias("role"), F.col("date_key").alias("d")),
        F.struct(F.lit("report").alias("role"), F.col("report_date").alias("d")),
    )
    x = c.select("retailer", "sales_amount", F.inline(roles)).where(F.col("d").isNotNull())
    return x.groupBy("retailer", "role", month_start("d").alias("month")).agg(
        dec(F.sum("sales_amount")).alias("sales_amount"))


def compact_label(c):
    """Amount as compact text: 1.2M, 3.4K or the whole number."""
    a = F.abs(c)
    return (F.when(a >= 1_000_000, F.concat(F.format_number(c / 1_000_000, 1), F.lit("M")))
            .when(a >= 1_000, F.concat(F.format_number(c / 1_000, 1), F.lit("K")))
            .otherwise(F.format_number(c, 0)))


def category_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display labels per category and month: single brand or 'Multiple
    Values', compact amount and a variance colour against the prior month."""
    w = _month(star.widened(Tables(spark, base_dir)))
    m = cut_lineage(w.groupBy("retailer", "category", "month").agg(
        dec(F.sum("sales_amount")).alias("amount"),
        F.countDistinct("brand").alias("_brands"), F.min("brand").alias("_brand")))
    j = _join_shift(m, _shifted(m, 1, "_prev"))
    status = (F.when(F.col("_prev").isNull() | (F.col("_prev") <= 0), "Gray")
              .when(F.col("amount") > F.col("_prev") * 1.1, "Green")
              .when(F.col("amount") < F.col("_prev") * 0.9, "Red").otherwise("Gray"))
    return j.select(
        "retailer", "category", "month",
        F.when(F.col("_brands") == 1, F.col("_brand")).otherwise("Multiple Values").alias("brand_label"),
        "amount", compact_label(F.col("amount").cast("double")).alias("amount_label"), status.alias("status"))


def monthly_category_amounts(t: Tables) -> DataFrame:
    """Monthly amounts per retailer and category, materialized because the
    period comparisons join it to itself."""
    f = _month(star.with_category(star.sales_fact(t), t))
    return cut_lineage(f.groupBy("retailer", "category", "month").agg(dec(F.sum("sales_amount")).alias("amount")))


def _shifted(m: DataFrame, months: int, name: str) -> DataFrame:
    return m.select(F.col("retailer").alias("_r"), F.col("category").alias("_c"),
                    F.add_months("month", months).alias("_m"), F.col("amount").alias(name))


def _join_shift(m: DataFrame, s: DataFrame) -> DataFrame:
    cond = (m.retailer == s._r) & m.category.eqNullSafe(s._c) & (m.month == s._m)
    return m.join(s, cond, "left").drop("_r", "_c", "_m")


def prior_period_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month amounts with the same month a year and a month earlier.  A
    self-join on shifted months, not ``lag``, so a missing month is NULL
    rather than skipped over."""
    m = monthly_category_amounts(Tables(spark, base_dir))
    j = _join_shift(_join_shift(m, _shifted(m, 12, "prior_year_amount")), _shifted(m, 1, "prior_month_amount"))

    def growth(var, base):
        return F.coalesce(F.try_divide(F.col(var).cast("double"), F.col(base).cast("double")), F.lit(0.0))

    return j.withColumns({
        "yoy_variance": dec(F.col("amount") - F.col("prior_year_amount")),
        "mom_variance": dec(F.col("amount") - F.col("prior_month_amount")),
    }).withColumns({
        "yoy_growth": growth("yoy_variance", "prior_year_amount"),
        "mom_growth": growth("mom_variance", "prior_month_amount"),
    }).select("retailer", "category", "month", "amount", "prior_year_amount", "prior_month_amount",
              "yoy_variance", "mom_variance", "yoy_growth", "mom_growth")


def budget_variance(spark: SparkSession, base_dir: str, growth_target: float = 0.05) -> DataFrame:
    """Actual against budget by retailer, category and month.  The feeds
    carry no budget, so the budget is derived: the same month a year earlier
    grown by ``growth_target``.  Variance percentage is 0 on a zero budget."""
    m = monthly_category_amounts(Tables(spark, base_dir))
    j = _join_shift(m, _shifted(m, 12, "_base"))
    budget = dec(F.col("_base") * F.lit(1 + growth_target).cast("decimal(6,4)"))
    return j.withColumn("budget", budget).select(
        "retailer", "category", "month", F.col("amount").alias("actual"), "budget",
        dec(F.col("amount") - F.coalesce(F.col("budget"), F.lit(0))).alias("variance"),
        F.coalesce(F.try_divide((F.col("amount") - F.col("budget")).cast("double"), F.col("budget").cast("double")),
                   F.lit(0.0)).alias("variance_pct"))


def daily_amounts(t: Tables) -> DataFrame:
    return star.sales_fact(t).groupBy("retailer", F.col("date_key").alias("date")).agg(
        dec(F.sum("sales_amount")).alias("daily_amount"))


def period_to_date_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-, quarter-, year-to-date and running totals of daily sales.
    The fact is reduced to days first, so the windows run over at most a few
    thousand rows per retailer."""
    from pyspark.sql import Window

    d = daily_amounts(Tables(spark, base_dir))
    upto = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def ptd(*parts):
        return dec(F.sum("daily_amount").over(upto.partitionBy("retailer", *parts).orderBy("date")))

    return d.select(
        "retailer", "date", "daily_amount",
        ptd(F.year("date"), F.month("date")).alias("mtd_amount"),
        ptd(F.year("date"), F.quarter("date")).alias("qtd_amount"),
        ptd(F.year("date")).alias("ytd_amount"),
        ptd().alias("running_amount"),
    )


def rolling_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 90-day (per day) and 12-month (per month) sales by retailer
    and category; range frames over day and month numbers, so gaps count as
    zero."""
    from pyspark.sql import Window

    t = Tables(spark, base_dir)
    f = star.with_category(star.sales_fact(t), t)
    daily = f.groupBy("retailer", "category", F.col("date_key").alias("period_start")).agg(
        dec(F.sum("sales_amount")).alias("amount"))
    dn = F.datediff("period_start", F.lit(dt.date(1970, 1, 1)))
    wd = Window.partitionBy("retailer", "category").orderBy(dn).rangeBetween(-89, 0)
    day_rows = daily.select(F.lit("day").alias("grain"), "retailer", "category", "period_start", "amount",
                            dec(F.sum("amount").over(wd)).alias("rolling_amount"))
    monthly = daily.groupBy("retailer", "category", month_start("period_start").alias("period_start")).agg(
        dec(F.sum("amount")).alias("amount"))
    mn = F.year("period_start") * 12 + F.month("period_start")
    wm = Window.partitionBy("retailer", "category").orderBy(mn).rangeBetween(-11, 0)
    month_rows = monthly.select(F.lit("month").alias("grain"), "retailer", "category", "period_start", "amount",
                                dec(F.sum("amount").over(wm)).alias("rolling_amount"))
    return day_rows.unionByName(month_rows)


def _year_filter(year: int):
    return (F.col("date_key") >= F.lit(dt.date(year, 1, 1))) & (F.col("date_key") < F.lit(dt.date(year + 1, 1, 1)))


def rank_products(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Products ranked within each retailer by yearly sales (rank with gaps),
    with a Top 10 flag and an inclusive percent rank.  Ranks are computed by
    the range-split ranking operator, never in one task per retailer."""
    from martlake.operators.ranking import rank_desc

    f = star.sales_fact(Tables(spark, base_dir)).where(_year_filter(year))
    a = f.groupBy("retailer", "product_id").agg(dec(F.sum("sales_amount")).alias("amount"))
    r = rank_desc(a, ["retailer"], "amount", "sales_rank", count_col="_n")
    return r.select(
        "retailer", "product_id", "amount", "sales_rank",
        F.when(F.col("sales_rank") <= 10, "Top 10").otherwise("Other").alias("top_flag"),
        F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise((F.col("sales_rank") - 1) / (F.col("_n") - 1))
        .alias("percent_rank"))


def category_share(spark: SparkSession, base_dir: str, year: int = 2024, region: str = "NORTH") -> DataFrame:
    """Subcategory share of the unfiltered total, of its category and of the
    region-filtered total."""
    w = star.widened(Tables(spark, base_dir)).where(_year_filter(year))
    totals = w.groupBy("retailer").agg(F.sum("sales_amount").alias("_all"))
    sel = w.where(F.col("region") == region).groupBy("retailer", "category", "subcategory").agg(
        dec(F.sum("sales_amount")).alias("amount"))
    from pyspark.sql import Window

    parent = F.sum("amount").over(Window.partitionBy("retailer", "category"))
    selected = F.sum("amount").over(Window.partitionBy("retailer"))
    s = sel.join(totals, "retailer", "left")
    return s.select(
        "retailer", "category", "subcategory", "amount",
        safe_ratio(F.col("amount"), F.col("_all")).alias("share_of_total"),
        safe_ratio(F.col("amount"), parent).alias("share_of_parent"),
        safe_ratio(F.col("amount"), selected).alias("share_of_selected"))


def top_products(spark: SparkSession, base_dir: str, year: int = 2024, n: int = 10) -> DataFrame:
    """The n best-selling products per retailer and category, ties at the cut
    kept.  ``rank() <= n`` is planned as a window group limit that keeps only
    candidate rows on each partition before the shuffle."""
    from pyspark.sql import Window

    t = Tables(spark, base_dir)
    a = star.sales_fact(t).where(_year_filter(year)).groupBy("retailer", "product_id").agg(
        dec(F.sum("sales_amount")).alias("amount"))
    a = star.with_category(a, t, extra=("product_name",))
    w = Window.partitionBy("retailer", "category").orderBy(F.col("amount").desc())
    return a.withColumn("sales_rank", F.rank().over(w)).where(F.col("sales_rank") <= n).select(
        "retailer", "category", "product_id", "product_name", "amount", "sales_rank")


def payback_period(spark: SparkSession, base_dir: str, investment: float = 50_000.0) -> DataFrame:
    """Per store, the first year in which cumulative yearly sales reach an
    initial investment (NULL when never)."""
    from pyspark.sql import Window

    y = _yearly(star.sales_fact(Tables(spark, base_dir)), ["retailer", "store_id"])
    w = Window.partitionBy("retailer", "store_id").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    c = y.withColumn("cumulative", F.sum(F.col("amount").cast("double")).over(w))
    return c.groupBy("retailer", "store_id").agg(
        F.min(F.when(F.col("cumulative") >= investment, F.col("year"))).alias("payback_year"),
        F.max("cumulative").alias("total_cash_flow"),
        F.lit(investment).alias("investment"))


def classify_sales_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    from martlake.plans.connectors import RETAIL

    s = star.current_sales(Tables(spark, base_dir), RETAIL).where(F.col("end_date").isNotNull())
    a, q = F.col("sales_amount"), F.col("sales_quantity")
    return s.select(
        "account_id", "connector_id", "store_key", "product_key", "end_date",
        F.when(q > 0, ratio4(a, q)).otherwise(F.lit(0).cast("decimal(18,4)")).alias("unit_price"),
        F.when(a >= 1000, "High").when(a >= 100, "Medium").otherwise("Low").alias("tier"),
        F.when(a.isNull() | q.isNull(), "Missing").when((a < 0) | (q < 0), "Invalid").otherwise("Valid")
        .alias("flag"))


def sales_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    c = star.clean_sales(Tables(spark, base_dir))
    a, q = F.col("sales_amount"), F.col("sales_quantity")
    rules = F.array(
        F.when((a != 0) & (q == 0), F.lit("amount_without_quantity")),
        F.when((q != 0) & (a == 0), F.lit("quantity_without_amount")),
        F.when((q != 0) & (F.abs(F.try_divide(a, q)) > 10000), F.lit("unit_price_too_high")),
    )
    return c.select("retailer", "account_id", "store_key", "product_key", "date_key",
                    F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"), "sales_amount",
                    "sales_quantity")


def linear_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares trend of daily sales per retailer with the day's
    position (not elapsed days) as x."""
    from pyspark.sql import Window

    d = daily_amounts(Tables(spark, base_dir))
    x = (F.row_number().over(Window.partitionBy("retailer").orderBy("date")) - 1).cast("double")
    p = d.select("retailer", x.alias("x"), F.col("daily_amount").cast("double").alias("y"))
    return p.groupBy("retailer").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"), F.pow(correlation("x", "y"), 2).alias("r2"))


def top_categories(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The n commonest product keys of the raw retail sales lines."""
    from pyspark.sql import Window

    from martlake.functions.cleaning import normalize_key

    raw = Tables(spark, base_dir)("retail_store_sales")
    counts = raw.groupBy(normalize_key("product_key").alias("product_key")).agg(F.count(F.lit(1)).alias("count"))
    total = raw.agg(F.count(F.lit(1)).alias("_total"))
    top = counts.orderBy(F.col("count").desc(), F.col("product_key").asc_nulls_last()).limit(n)
    w = Window.orderBy(F.col("count").desc(), F.col("product_key").asc_nulls_last())
    return top.crossJoin(total).select(
        F.row_number().over(w).cast("int").alias("rank"), "product_key", "count",
        (F.col("count") / F.col("_total")).alias("share"))
