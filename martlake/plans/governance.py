"""Data tests, reconciliation, freshness, expectation suites, audits and
structural validation of the feeds and the star."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.cleaning import normalize_key
from martlake.operators import checks
from martlake.plans import star
from martlake.plans.connectors import CONNECTORS, GROCERY, RETAIL
from martlake.session import cut_lineage
from martlake.sources.readers import Tables
from martlake.sources.schemas import DDL, FEEDS, schema

AS_OF_TS = dt.datetime(2025, 1, 1, 0, 0, 0)


def star_data_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Not-null, unique, relationship and accepted-values tests of the star;
    one row per failing row and test."""
    t = Tables(spark, base_dir)
    # each input feeds several tests: materialize it once
    sales, inv = cut_lineage(star.sales_fact(t)), cut_lineage(star.inventory_fact(t))
    prod, store = cut_lineage(star.product_dim(t)), cut_lineage(star.store_dim(t))
    parts = [
        checks.check_not_null(sales, "harmonized_sales_fact",
                              ["sales_id", "store_id", "product_id", "retailer_id", "date_key"], "sales_id"),
        checks.check_not_null(inv, "harmonized_inventory_fact",
                              ["inventory_id", "store_id", "product_id", "retailer_id", "date_key"], "inventory_id"),
        checks.check_unique(sales, "harmonized_sales_fact", "sales_id", ["retailer"]),
        checks.check_unique(inv, "harmonized_inventory_fact", "inventory_id", ["retailer"]),
        checks.check_unique(prod, "product_dimension", "product_id", ["retailer"]),
        checks.check_unique(store, "store_dimension", "store_id", ["retailer"]),
        checks.check_relationship(sales, prod, "harmonized_sales_fact", "product_id", "sales_id", ["retailer"]),
        checks.check_relationship(sales, store, "harmonized_sales_fact", "store_id", "sales_id", ["retailer"]),
        checks.check_relationship(inv, prod, "harmonized_inventory_fact", "product_id", "inventory_id", ["retailer"]),
        checks.check_relationship(inv, store, "harmonized_inventory_fact", "store_id", "inventory_id", ["retailer"]),
        checks.check_accepted_values(prod, "product_dimension", "product_status",
                                     ["ACTIVE", "INACTIVE", "DISCONTINUED"], "product_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def feed_freshness(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF_TS,
                   stale_hours: int = 26) -> DataFrame:
    """Hours since each feed's newest load; STALE beyond ``stale_hours``."""
    t = Tables(spark, base_dir)
    frames = [t(name).where(F.col("ingestion_timestamp") <= F.lit(as_of))
              .agg(F.max("ingestion_timestamp").alias("max_loaded")).withColumn("table_name", F.lit(name))
              for name in FEEDS]
    u = reduce(DataFrame.unionByName, frames)
    hours = F.floor((F.lit(as_of).cast("long") - F.col("max_loaded").cast("long")) / 3600).cast("long")
    return u.select("table_name", "max_loaded", hours.alias("hours_since")).withColumn(
        "status", F.when(F.col("max_loaded").isNull() | (F.col("hours_since") > stale_hours), "STALE")
        .otherwise("FRESH"))


#: Hours after which a table of each tag is stale.
FRESHNESS_HOURS = {"critical": 2, "hourly": 6, "daily": 30, None: 24}
#: Tag of each warehouse table and the feeds it is built from.
WAREHOUSE_TABLES = {
    "load_retail_sales": ("hourly", [RETAIL.sales]),
    "load_grocery_sales": ("hourly", [GROCERY.sales]),
    "load_retail_inventory": ("hourly", [RETAIL.inventory]),
    "load_grocery_inventory": ("hourly", [GROCERY.inventory]),
    "harmonized_sales_fact": ("critical", [c.sales for c in CONNECTORS]),
    "harmonized_inventory_fact": ("critical", [c.inventory for c in CONNECTORS]),
    "product_dimension": ("daily", [c.products for c in CONNECTORS]),
    "store_dimension": ("daily", [c.stores for c in CONNECTORS]),
    "supplier_dimension": (None, [c.products for c in CONNECTORS]),
}


def warehouse_freshness(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF_TS) -> DataFrame:
    """Whole hours since each warehouse table last got data, against the limit
    of its tag; a table without any data is stale.  Each feed is read once."""
    t = Tables(spark, base_dir)
    newest = reduce(DataFrame.unionByName, [
        t(feed).where(F.col("ingestion_timestamp") <= F.lit(as_of)).agg(F.max("ingestion_timestamp").alias("loaded"))
        .withColumn("feed", F.lit(feed)) for feed in FEEDS])
    tables = spark.createDataFrame(
        [(name, tag, FRESHNESS_HOURS[tag], feed) for name, (tag, feeds) in WAREHOUSE_TABLES.items() for feed in feeds],
        "table_name string, tag string, threshold_hours int, feed string")
    latest = tables.join(newest, "feed", "left").groupBy("table_name", "tag", "threshold_hours").agg(
        F.max("loaded").alias("latest_update"))
    hours = F.timestamp_diff("HOUR", F.col("latest_update"), F.lit(as_of))
    return latest.withColumn("hours_since_update", hours).withColumn(
        "freshness_status", F.when(F.col("hours_since_update") <= F.col("threshold_hours"), "FRESH").otherwise("STALE"))


def reconcile_sales_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount (each row rounded to cents), row count and distinct product and
    store pairs of the cleaned layer against the harmonized fact; both totals
    rounded to integers, failing beyond one unit."""
    t = Tables(spark, base_dir)
    src = star.clean_sales(t).where(star.date_window("date_key"))
    fact = star.sales_fact(t)

    def totals(df, pair):
        return df.groupBy("retailer").agg(
            F.sum(F.round("sales_amount", 2)).alias("sum"),
            F.count(F.lit(1)).cast("decimal(38,0)").alias("count"),
            F.countDistinct(*pair).cast("decimal(38,0)").alias("countdistinct"))

    measures = ["sum", "count", "countdistinct"]

    def long(df, name):
        return df.select("retailer", F.inline(F.array(*[F.struct(F.lit(m).alias("measure"),
                                                                 F.round(F.col(m), 0).cast("decimal(38,0)")
                                                                 .alias(name)) for m in measures])))

    s = long(totals(src, ["store_key", "product_key"]), "source_total")
    f = long(totals(fact, ["product_id", "store_id"]), "tested_total")
    j = s.join(f, ["retailer", "measure"], "full")
    diff = (F.col("tested_total") - F.col("source_total")).cast("decimal(38,0)")
    return j.select("retailer", "measure", "source_total", "tested_total", diff.alias("difference")).withColumn(
        "status", F.when(F.abs(F.col("difference")) > 1, "fail").otherwise("pass"))


def reconcile_load_counts(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2024, 12, 20)) -> DataFrame:
    """Rows loaded on ``as_of`` by each raw sales feed against the rows of the
    current source table stamped with that load date."""
    t = Tables(spark, base_dir)
    frames = []
    for c in CONNECTORS:
        raw = t(c.sales).where(F.to_date("ingestion_timestamp") == F.lit(as_of)).agg(
            F.count(F.lit(1)).alias("raw_count"))
        cur = star.current_sales(t, c).where(F.to_date("ingestion_timestamp") == F.lit(as_of)).agg(
            F.count(F.lit(1)).alias("loaded_count"))
        frames.append(raw.crossJoin(cur).withColumn("feed", F.lit(c.sales)))
    u = reduce(DataFrame.unionByName, frames)
    return u.select("feed", "raw_count", "loaded_count",
                    F.when(F.col("raw_count") == F.col("loaded_count"), "pass").otherwise("fail").alias("status"))


UPC_PATTERN = r"^[0-9]{12}$"


def run_expectations(spark: SparkSession, base_dir: str, table: str = "retail_store_sales") -> DataFrame:
    """A fixed expectation suite over the raw retail sales feed, evaluated in
    one aggregate pass plus a distinct count, with the suite success rate."""
    t = Tables(spark, base_dir)
    df = t(table)
    file_cols = spark.read.parquet(t.path(table)).columns
    declared = [f.name for f in schema(table).fields]
    order_ok = 1.0 if file_cols == declared else 0.0
    a = df.agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        (F.count("store_key") / F.count(F.lit(1))).alias("store_nonnull"),
        (F.countDistinct("product_key") / F.count("product_key")).alias("product_unique"),
        F.coalesce(F.avg(F.col("sales_quantity").between(-1000, 1000).cast("double")), F.lit(1.0)).alias("qty_in"),
        F.coalesce(F.avg(F.col("upc").rlike(UPC_PATTERN).cast("double")), F.lit(1.0)).alias("upc_ok"),
        F.avg(F.col("sales_amount").cast("double")).alias("amount_mean"),
        F.stddev_samp(F.col("sales_amount").cast("double")).alias("amount_std"),
    )

    def row(name, column, success, observed):
        return F.struct(F.lit(name).alias("name"), F.lit(column).cast("string").alias("column_name"),
                        F.coalesce(success, F.lit(False)).alias("success"), observed.cast("double").alias("observed"))

    r = F.col
    items = [
        row("expect_table_row_count_to_be_between", None, r("rows").between(1, 1e10), r("rows")),
        row("expect_table_columns_to_match_ordered_list", None, F.lit(order_ok == 1.0), F.lit(order_ok)),
        row("expect_column_values_to_not_be_null", "store_key", r("store_nonnull") >= 0.99, r("store_nonnull")),
        row("expect_column_values_to_be_unique", "product_key", r("product_unique") == 1.0, r("product_unique")),
        row("expect_column_values_to_be_between", "sales_quantity", r("qty_in") == 1.0, r("qty_in")),
        row("expect_column_values_to_match_regex", "upc", r("upc_ok") == 1.0, r("upc_ok")),
        row("expect_column_proportion_of_unique_values_to_be_between", "product_key",
            r("product_unique") >= 0.001, r("product_unique")),
        row("expect_column_mean_to_be_between", "sales_amount", r("amount_mean").between(0, 500), r("amount_mean")),
        row("expect_column_stdev_to_be_between", "sales_amount", r("amount_std").between(0, 1000), r("amount_std")),
    ]
    res = a.select(F.inline(F.array(*items)))
    rate = res.agg((F.sum(F.col("success").cast("int")) / 9.0).alias("observed"),
                   F.min(F.col("success").cast("int")).cast("boolean").alias("success")).select(
        F.lit("success_rate").alias("name"), F.lit(None).cast("string").alias("column_name"), "success", "observed")
    return res.unionByName(rate)


LOADS = {
    "load_retail_sales": (RETAIL, "sales"),
    "load_grocery_sales": (GROCERY, "sales"),
    "load_retail_inventory": (RETAIL, "inventory"),
    "load_grocery_inventory": (GROCERY, "inventory"),
}


def audit_records(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    run_id = run_id or uuid.uuid4().hex
    frames = []
    for name, (c, kind) in LOADS.items():
        df = star.current_sales(t, c) if kind == "sales" else star.current_inventory(t, c)
        date = "end_date" if kind == "sales" else "report_date"
        keys = ["account_id", "connector_id", c.store_key, c.product_key, date]
        prof = checks.cell_profile(df, nan_as_null=False)
        dk = df.agg(F.countDistinct(F.struct(*keys)).alias("distinct_keys"))
        frames.append(prof.crossJoin(dk).select(
            F.lit(name).alias("table_name"), "row_count", "distinct_keys",
            checks.completeness_of(df).alias("completeness")))
    return reduce(DataFrame.unionByName, frames).withColumns(
        {"run_id": F.lit(run_id), "audited_at": F.current_timestamp()})


def audit_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit record of each loaded source table: rows, distinct business keys
    and completeness, with run metadata.  ``append_audit`` stores them."""
    return audit_records(spark, base_dir)


def append_audit(audit: DataFrame, path: str) -> None:
    """Append audit rows to the persistent audit table at ``path``."""
    audit.write.mode("append").parquet(path)


def _feed_keys(name: str) -> list[str]:
    for c in CONNECTORS:
        if name in (c.sales, c.inventory):
            return [c.store_key, c.product_key]
        if name == c.products:
            return [c.product_key]
        if name == c.stores:
            return [c.store_key]
    return []


def validate_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Structure of each raw feed as found in its file: shape, NULL cells,
    duplicate rows, mostly-NULL columns and missing required columns."""
    t = Tables(spark, base_dir)
    frames = []
    for name in FEEDS:
        df = spark.read.parquet(t.path(name))
        required = ["account_id", "connector_id", "ingestion_timestamp", "report_date", *_feed_keys(name)]
        missing = sorted(c for c in required if c not in df.columns)
        prof = checks.cell_profile(df, nan_as_null=False)
        mostly = F.array_sort(F.filter(F.array(*[F.when(F.col(f"null_{c}") > F.col("row_count") * 0.5, F.lit(c))
                                                 for c in df.columns]), lambda x: x.isNotNull()))
        frames.append(prof.crossJoin(checks.duplicate_rows(df)).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"),
            F.col("null_cells").cast("long").alias("null_cells"), "duplicate_rows",
            mostly.alias("mostly_null_columns"),
            F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("missing_required"),
            F.lit(not missing).alias("valid")))
    return reduce(DataFrame.unionByName, frames)


def feed_load_health(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Completion rate (tenant, keys and date all present and not blank),
    error rate and days since the last load of each raw feed."""
    t = Tables(spark, base_dir)
    frames = []
    for name in FEEDS:
        df = t(name)
        date = "end_date" if name.endswith("_sales") else "report_date"
        cols = ["account_id", "connector_id", *_feed_keys(name)]
        ok = reduce(lambda a, b: a & b, [F.coalesce(F.length(F.trim(F.col(c))) > 0, F.lit(False)) for c in cols])
        ok = ok & F.col(date).isNotNull()
        last = F.max(F.when(F.to_date("ingestion_timestamp") <= F.lit(as_of), F.col("ingestion_timestamp")))
        frames.append(df.agg(
            F.count(F.lit(1)).alias("row_count"), F.avg(ok.cast("double")).alias("completion_rate"),
            last.alias("last_load")).withColumn("table_name", F.lit(name)))
    u = reduce(DataFrame.unionByName, frames)
    return u.select("table_name", "row_count", "completion_rate", (1.0 - F.col("completion_rate")).alias("error_rate"),
                    "last_load", F.datediff(F.lit(as_of), F.to_date("last_load")).alias("days_since_last_load"))


GATE_TABLES = ["customer_profiles", "model_scores", "experiment_events", "retail_store_sales"]


def gate_scores(df: DataFrame, name: str, threshold: float = 0.8) -> DataFrame:
    """Ingestion gate of one table: max(0, 1 - .5 missing - .3 duplicates).
    An empty table has no rates and fails with score 0."""
    prof = checks.cell_profile(df, nan_as_null=True)
    n_cols = len(df.columns)
    g = prof.crossJoin(checks.duplicate_rows(df)).select(
        F.lit(name).alias("table_name"), "row_count",
        F.try_divide("null_cells", F.col("row_count") * F.lit(n_cols)).alias("missing_rate"),
        F.try_divide("duplicate_rows", "row_count").alias("duplicate_rate"))
    score = F.greatest(F.lit(0.0), 1.0 - 0.5 * F.col("missing_rate") - 0.3 * F.col("duplicate_rate"))
    return g.withColumn("score", score).withColumn("passed", F.col("score") >= threshold)


def ingestion_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reduce(DataFrame.unionByName, [gate_scores(t(n), n) for n in GATE_TABLES])


def daily_completeness(df: DataFrame, ts: str = "ingestion_timestamp") -> DataFrame:
    """One run per UTC load date: rows and the mean non-NULL share of the
    columns over that day's rows."""
    cols = df.columns
    g = df.groupBy(F.to_date(ts).alias("run_date")).agg(F.count(F.lit(1)).alias("row_count"),
                                                        *[F.count(c).alias(f"_n{i}") for i, c in enumerate(cols)])
    score = reduce(lambda a, b: a + b, [F.col(f"_n{i}") / F.col("row_count") for i in range(len(cols))]) / len(cols)
    return g.select("run_date", "row_count", score.alias("score"))


def daily_quality_anomalies(spark: SparkSession, base_dir: str, min_runs: int = 10, k: float = 2.0) -> DataFrame:
    """Completeness history of the retail sales feed by load date; from the
    10th run on, a run is anomalous beyond ``k`` population deviations of
    all earlier runs.  The history has one row per day, so its window is
    small whatever the feed size."""
    from pyspark.sql import Window

    h = daily_completeness(Tables(spark, base_dir)("retail_store_sales"))
    w = Window.orderBy("run_date")
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    h = h.withColumns({"run_number": F.row_number().over(w).cast("int"), "prior_mean": F.avg("score").over(prior),
                       "prior_std": F.stddev_pop("score").over(prior)})
    anomaly = (F.col("run_number") >= min_runs) & (F.abs(F.col("score") - F.col("prior_mean")) > k * F.col("prior_std"))
    return h.select("run_date", "run_number", "row_count", "score", "prior_mean", "prior_std",
                    F.coalesce(anomaly, F.lit(False)).alias("is_anomaly"))


def quality_trend(spark: SparkSession, base_dir: str, last: int = 10) -> DataFrame:
    """Slope of daily completeness over each feed's last ten runs."""
    from martlake.plans.monitoring import trend_of_last

    t = Tables(spark, base_dir)
    feeds = ["retail_store_sales", "grocery_location_sales", "retail_store_inventory", "grocery_location_inventory"]
    h = reduce(DataFrame.unionByName, [daily_completeness(t(n)).withColumn("table_name", F.lit(n)) for n in feeds])
    runs = h.groupBy("table_name").agg(F.count(F.lit(1)).alias("runs"))
    tr = trend_of_last(h, ["table_name"], "run_date", "score", last)
    j = runs.join(tr, "table_name")
    enough = F.col("runs") >= last
    trend = (F.when(~enough, "insufficient").when(F.col("slope") > 0.01, "improving")
             .when(F.col("slope") < -0.01, "declining").otherwise("stable"))
    return j.select("table_name", "runs", F.col("mean").alias("mean_score"),
                    F.when(enough, F.col("slope")).alias("slope"), trend.alias("trend"))
