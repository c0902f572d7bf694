"""Customer-table analytics: feature drift between early and late 2024
profiles, profiling, data quality, labels and engineered features."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.keys import finite
from martlake.functions.stats import chi2_sf, correlation, ks_pvalue, norm_cdf
from martlake.operators import quality
from martlake.operators.checks import duplicate_rows
from martlake.operators.rank_correlation import kendall_tau
from martlake.operators.ranking import average_ranks, cumulative, exact_quantiles, two_sample_ks, value_positions
from martlake.sources.readers import Tables

FEATURES = ["customer_age", "annual_income", "purchase_frequency", "avg_basket_size", "days_since_last_purchase",
            "loyalty_score", "seasonal_factor"]
SPLIT_DATE = dt.date(2024, 7, 1)
AS_OF = dt.datetime(2025, 1, 1)


def profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir)("customer_profiles")


def with_side(df: DataFrame) -> DataFrame:
    """side = 1 for the baseline (profiles before July 2024), 0 for later."""
    return df.withColumn("side", F.when(F.col("profile_date") < F.lit(SPLIT_DATE), 1).otherwise(0))


def feature_long(df: DataFrame, features=FEATURES) -> DataFrame:
    """(feature, value, side) for every finite feature value."""
    items = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features])
    return with_side(df).select("side", F.inline(items)).where(F.col("v").isNotNull() & ~F.isnan("v"))


def psi_table(long: DataFrame, by: list, bins: int = 10) -> DataFrame:
    """Population stability index of side 0 against side 1 per group: equal
    width right-closed bins on the baseline range (minimum in the first);
    current values outside the range dropped; empty bins skipped."""
    rng = long.groupBy(*by).agg(F.min(F.when(F.col("side") == 1, F.col("v"))).alias("lo"),
                                F.max(F.when(F.col("side") == 1, F.col("v"))).alias("hi"),
                                F.count_if(F.col("side") == 1).alias("baseline_rows"),
                                F.count_if(F.col("side") == 0).alias("current_rows"))
    j = long.join(rng, by).where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")) & (F.col("hi") > F.col("lo")))
    b = F.greatest(F.lit(1), F.ceil((F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * bins)).cast("int")
    counts = j.groupBy(*by, b.alias("bin")).agg(F.count_if(F.col("side") == 1).alias("r"),
                                                F.count_if(F.col("side") == 0).alias("c"))
    w_tot = counts.groupBy(*by).agg(F.sum("r").alias("rt"), F.sum("c").alias("ct"))
    s = counts.join(w_tot, by).where((F.col("r") > 0) & (F.col("c") > 0))
    rr, cc = F.col("r") / F.col("rt"), F.col("c") / F.col("ct")
    psi = s.groupBy(*by).agg(F.sum((cc - rr) * F.log(cc / rr)).alias("psi"))
    out = rng.join(psi, by, "left").withColumn(
        "psi", F.when((F.col("hi") > F.col("lo")) & (F.col("current_rows") > 0),
                      F.coalesce(F.col("psi"), F.lit(0.0))))
    return out.withColumn("severity", F.when(F.col("psi") > 0.5, "critical").when(F.col("psi") > 0.3, "high")
                          .when(F.col("psi") > 0.2, "medium").otherwise("none"))


def psi_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    p = psi_table(feature_long(profiles(spark, base_dir)), ["feature"])
    return p.select("feature", "baseline_rows", "current_rows", "psi", "severity")


def ks_table(long: DataFrame, by: list) -> DataFrame:
    ks = two_sample_ks(long, by, "v", "side")
    p = ks_pvalue(F.col("d"), F.col("n"), F.col("m"))
    valid = (F.col("n") > 0) & (F.col("m") > 0)
    return ks.select(*by, F.col("n").alias("n_baseline"), F.col("m").alias("n_current"),
                     F.when(valid, F.col("d")).alias("statistic"), F.when(valid, p).alias("p_value")).withColumn(
        "drift", F.coalesce(F.col("p_value") < 0.05, F.lit(False)))


def ks_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return ks_table(feature_long(profiles(spark, base_dir)), ["feature"])


def mann_whitney_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-sided U test from pooled mid-ranks; ranks come from cumulative
    counts over distinct values, never a single sorted partition."""
    long = feature_long(profiles(spark, base_dir))
    counts = long.groupBy("feature", "v").agg(F.count_if(F.col("side") == 1).alias("a"),
                                              F.count_if(F.col("side") == 0).alias("b"))
    counts = counts.withColumn("t", F.col("a") + F.col("b"))
    c = cumulative(counts, ["feature"], "v", ["t"])
    mid = F.col("before_t") + (F.col("t") + 1) / 2.0
    agg = c.groupBy("feature").agg(F.sum(F.col("a") * mid).alias("r1"), F.sum("a").alias("n1"),
                                   F.sum("b").alias("n2"),
                                   F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("ties"))
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    N = n1 + n2
    u = F.col("r1") - n1 * (n1 + 1) / 2
    mu = n1 * n2 / 2
    sigma = F.sqrt(n1 * n2 / 12 * ((N + 1) - F.col("ties") / (N * (N - 1))))
    z = (F.abs(u - mu) - 0.5) / sigma
    p = F.when(sigma > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), 2 * (1 - norm_cdf(z))))).otherwise(F.lit(1.0))
    out = agg.select("feature", u.alias("u_statistic"), F.when(sigma > 0, z).alias("z"), p.alias("p_value"))
    return out.withColumn("drift", F.coalesce(F.col("p_value") < 0.05, F.lit(False)))


def moment_drift(spark: SparkSession, base_dir: str, threshold: float = 3.0) -> DataFrame:
    long = feature_long(profiles(spark, base_dir))

    def side(fn, s):
        return fn(F.when(F.col("side") == s, F.col("v")))

    a = long.groupBy("feature").agg(side(F.avg, 1).alias("mean_baseline"), side(F.avg, 0).alias("mean_current"),
                                    side(F.stddev_samp, 1).alias("std_baseline"),
                                    side(F.stddev_samp, 0).alias("std_current"))
    ok = F.col("std_baseline") > 0
    a = a.withColumns({
        "mean_shift": F.when(ok, F.abs(F.col("mean_current") - F.col("mean_baseline")) / F.col("std_baseline")),
        "std_shift": F.when(ok, F.abs(F.col("std_current") - F.col("std_baseline")) / F.col("std_baseline"))})
    return a.withColumn("drift", F.coalesce((F.col("mean_shift") > threshold) | (F.col("std_shift") > threshold),
                                            F.lit(False)))


def categorical_drift(spark: SparkSession, base_dir: str, features=("customer_segment", "region")) -> DataFrame:
    d = with_side(profiles(spark, base_dir))
    items = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("v")) for f in features])
    long = d.select("side", F.inline(items)).where(F.col("v").isNotNull())
    counts = long.groupBy("feature", "v").agg(F.count_if(F.col("side") == 1).alias("r"),
                                              F.count_if(F.col("side") == 0).alias("c"))
    tot = counts.groupBy("feature").agg(F.sum("r").alias("rt"), F.sum("c").alias("ct"))
    j = counts.join(tot, "feature").withColumn("expected", F.try_divide("r", "rt") * F.col("ct"))
    agg = j.groupBy("feature").agg(
        F.sum(F.when(F.col("expected") > 0, F.pow(F.col("c") - F.col("expected"), 2) / F.col("expected")))
        .alias("chi2"),
        F.count_if(F.col("expected") > 0).alias("_k"),
        F.array_sort(F.collect_list(F.when((F.col("r") == 0) & (F.col("c") > 0), F.col("v")))).alias("unseen"))
    df_ = F.greatest(F.col("_k") - 1, F.lit(0)).cast("int")
    p = F.when(df_ >= 1, chi2_sf(F.col("chi2"), df_.cast("double")))
    return agg.select("feature", "chi2", df_.alias("df"), p.alias("p_value"), "unseen").withColumn(
        "drift", F.coalesce(F.col("p_value") < 0.05, F.lit(False)))


def profile_numeric_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moments with bias-corrected skew and kurtosis, exact quartiles,
    whiskers and outlier counts of every numeric column."""
    df = profiles(spark, base_dir)
    long = quality.long_numeric(df, quality.numeric_columns(df, exclude=("customer_id",)))
    m = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"),
                                        F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
                                        F.max("v").alias("max"))
    j = long.join(m.select("column_name", F.col("mean").alias("_mu")), "column_name")
    dev = F.col("v") - F.col("_mu")
    cm = j.groupBy("column_name").agg(F.avg(F.pow(dev, 2)).alias("m2"), F.avg(F.pow(dev, 3)).alias("m3"),
                                      F.avg(F.pow(dev, 4)).alias("m4"))
    fen = quality.fences(long)
    w = long.join(fen.drop("n"), "column_name").groupBy("column_name").agg(
        F.min(F.when(F.col("v") >= F.col("lower_fence"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("upper_fence"), F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < F.col("lower_fence")) | (F.col("v") > F.col("upper_fence"))).alias("outliers"))
    out = m.join(cm, "column_name").join(fen.drop("n"), "column_name").join(w, "column_name")
    n = F.col("n").cast("double")
    g1 = F.when(F.col("m2") > 0, F.col("m3") / F.pow(F.col("m2"), 1.5))
    g2 = F.when(F.col("m2") > 0, F.col("m4") / F.pow(F.col("m2"), 2) - 3)
    skew = F.when(n > 2, g1 * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(n > 3, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return out.select("column_name", "n", "mean", "std", "min", "max", "q1", "median", "q3", skew.alias("skew"),
                      kurt.alias("kurtosis"), "lower_whisker", "upper_whisker", "outliers")


def histogram(spark: SparkSession, base_dir: str, bins: int = 30) -> DataFrame:
    df = profiles(spark, base_dir)
    long = quality.long_numeric(df, quality.numeric_columns(df, exclude=("customer_id",)))
    r = long.groupBy("column_name").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    wdt = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), 0).otherwise(
        F.least(F.lit(bins - 1), F.floor((F.col("v") - F.col("lo")) / wdt))).cast("int")
    counts = long.join(r, "column_name").groupBy("column_name", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = r.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    const = F.col("hi") == F.col("lo")
    grid = grid.select("column_name", "bin",
                       F.when(const, F.col("lo")).otherwise(F.col("lo") + F.col("bin") * wdt).alias("bin_low"),
                       F.when(const, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * wdt).alias("bin_high"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "bin_low", "bin_high", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise-complete Pearson and Spearman correlations.  Spearman ranks
    are recomputed per pair over that pair's rows, as ties and missing
    values differ between pairs."""
    df = profiles(spark, base_dir)
    cols = quality.numeric_columns(df, exclude=("customer_id",))
    clean = df.select(F.monotonically_increasing_id().alias("_id"),
                      *[finite(F.col(c).cast("double")).alias(c) for c in cols])
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    items = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(a).alias("x"),
                               F.col(b).alias("y")) for a, b in pairs])
    long = clean.select("_id", F.inline(items)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    key = ["column_a", "column_b"]
    pear = long.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), correlation("x", "y").alias("pearson"))
    rx = average_ranks(long, key, "x", "rx")
    rxy = average_ranks(rx, key, "y", "ry")
    spear = rxy.groupBy(*key).agg(correlation("rx", "ry").alias("spearman"))
    j = pear.join(spear, key, "left")
    ok = F.col("n") >= 2
    res = j.select(*key, "n", F.inline(F.array(
        F.struct(F.lit("pearson").alias("method"), F.when(ok, F.col("pearson")).alias("correlation")),
        F.struct(F.lit("spearman").alias("method"), F.when(ok, F.col("spearman")).alias("correlation")))))
    res = res.withColumn("correlation", F.when(F.isnan("correlation"), None).otherwise(F.col("correlation")))
    mirror = res.where(F.col("column_a") != F.col("column_b")).select(
        F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"), "n", "method", "correlation")
    return res.unionByName(mirror).select("method", "column_a", "column_b", "n", "correlation")


def kendall_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kendall's tau-b between all numeric columns, less moved by outliers and
    ties than the other two correlations."""
    df = profiles(spark, base_dir)
    return kendall_tau(df, quality.numeric_columns(df, exclude=("customer_id",)))


def dataset_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    df = profiles(spark, base_dir)
    aggs = [F.count(F.lit(1)).alias("row_count")] + [F.count_if(quality.missing(f)).alias(f"m{i}")
                                                    for i, f in enumerate(df.schema.fields)]

    def kind(f):
        if isinstance(f.dataType, quality.NUMERIC):
            return "numeric"
        if f.dataType.simpleString() in ("date", "timestamp"):
            return "date"
        return "text"

    items = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                               F.lit(kind(f)).alias("kind"), F.col(f"m{i}").cast("long").alias("missing"))
                      for i, f in enumerate(df.schema.fields)])
    a = df.agg(*aggs).crossJoin(duplicate_rows(df))
    return a.select(F.inline(items), "row_count", "duplicate_rows").select(
        "position", "column_name", "kind", "missing", (100.0 * F.col("missing") / F.col("row_count")).alias("missing_pct"),
        "row_count", "duplicate_rows")


def quality_scorecard(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Six quality dimensions of the customer table with the weighted
    overall score and its alert level.  ``record_assessment`` stores it."""
    scores, _ = quality.scorecard(profiles(spark, base_dir), as_of)
    return scores


def quality_issues(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    scores, cm = quality.scorecard(profiles(spark, base_dir), as_of)
    rules = [
        ("completeness", F.col("null_share"), 0.05, F.col("null_share") > 0.05),
        ("accuracy", F.col("outlier_share"), 0.10, (F.col("kind") == "numeric") & (F.col("outlier_share") > 0.10)),
        ("consistency", F.col("pattern_share"), 0.95, (F.col("kind") == "text") & (F.col("pattern_share") < 0.95)),
        ("timeliness", F.col("age_hours"), 24.0, (F.col("kind") == "date") & (F.col("age_hours") > 24)),
    ]
    frames = [cm.where(cond).select(F.lit(d).alias("dimension"), "column_name", v.cast("double").alias("measured"),
                                    F.lit(th).alias("threshold")) for d, v, th, cond in rules]
    dup = cm.select((F.col("duplicate_rows") / F.col("_rows")).alias("measured")).limit(1).where(
        F.col("measured") > 0.02).select(F.lit("uniqueness").alias("dimension"),
                                         F.lit(None).cast("string").alias("column_name"), "measured",
                                         F.lit(0.02).alias("threshold"))
    issues = reduce(DataFrame.unionByName, frames + [dup])
    j = issues.join(scores.select("dimension", "score"), "dimension", "left")
    prio = F.when(F.col("score") < 0.6, "high").when(F.col("score") < 0.8, "medium").otherwise("low")
    advice = (F.when(F.col("dimension") == "completeness", F.lit("Fill or source the missing values of "))
              .when(F.col("dimension") == "accuracy", F.lit("Review outlying values of "))
              .when(F.col("dimension") == "consistency", F.lit("Standardize the format of "))
              .when(F.col("dimension") == "timeliness", F.lit("Refresh the data behind "))
              .otherwise(F.lit("Remove duplicate rows of ")))
    return j.select("dimension", "column_name", "measured", "threshold", prio.alias("priority"),
                    F.concat(advice, F.coalesce(F.col("column_name"), F.lit("the table"))).alias("advice"))


def record_assessment(scores: DataFrame, dataset: str, history_path: str, report_path: str | None = None) -> None:
    """Append a scorecard to the quality history table and, optionally,
    write it as a JSON report."""
    stamped = scores.withColumns({"dataset": F.lit(dataset), "assessed_at": F.current_timestamp()})
    stamped.write.mode("append").parquet(history_path)
    if report_path:
        stamped.coalesce(1).write.mode("overwrite").json(report_path)


def validate_training_batch(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    """Score the late-2024 profiles for training use against the baseline."""
    df = with_side(profiles(spark, base_dir))
    base, cur = df.where("side = 1").drop("side"), df.where("side = 0").drop("side")
    schema_match = sum(1 for f in base.schema.fields if f in cur.schema.fields) / len(base.schema.fields)
    fields = cur.schema.fields
    a = cur.agg(F.count(F.lit(1)).alias("rows"),
                *[F.count_if(quality.missing(f)).alias(f"m{i}") for i, f in enumerate(fields)],
                *[F.count_if(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
    k = len(fields)
    missing_rate = reduce(lambda x, y: x + y, [F.col(f"m{i}") for i in range(k)]) / (F.col("rows") * k)
    completeness = reduce(lambda x, y: x + y, [1 - F.col(f"n{i}") / F.col("rows") for i in range(k)]) / k
    long = quality.long_numeric(cur, FEATURES)
    outl = quality.outlier_counts(long).agg(F.sum("outliers").alias("outlier_cells"))
    drift = ks_drift(spark, base_dir).agg(F.avg(F.col("drift").cast("double")).alias("drift_share"))
    j = a.crossJoin(outl).crossJoin(drift)
    out = j.select(F.lit(schema_match).alias("schema_match"), missing_rate.alias("missing_rate"),
                   F.least(F.lit(1.0), F.col("outlier_cells") / F.col("rows")).alias("outlier_rate"),
                   "drift_share", completeness.alias("completeness"))
    score = (0.25 * F.col("schema_match") + 0.2 * (1 - F.col("missing_rate")) + 0.15 * (1 - F.col("outlier_rate"))
             + 0.2 * (1 - F.col("drift_share")) + 0.2 * F.col("completeness"))
    return out.withColumn("score", score).withColumn("passed", F.col("score") >= threshold)


def high_value_labels(spark: SparkSession, base_dir: str, q: float = 0.7) -> DataFrame:
    df = profiles(spark, base_dir)
    th = exact_quantiles(df, [], "target_sales", [q]).select(F.col("q_0").alias("threshold"))
    return df.select("customer_id", "target_sales").crossJoin(th).withColumn(
        "high_value", (F.col("target_sales") > F.col("threshold")).cast("int"))


def customer_value_features(spark: SparkSession, base_dir: str) -> DataFrame:
    df = profiles(spark, base_dir)
    g = {c: finite(F.col(c).cast("double")) for c in ("annual_income", "loyalty_score", "purchase_frequency",
                                                      "avg_basket_size", "days_since_last_purchase")}
    return df.select(
        "customer_id", (g["annual_income"] * g["loyalty_score"] / 100).alias("customer_value_proxy"),
        (g["purchase_frequency"] * g["avg_basket_size"]).alias("shopping_intensity"),
        (1 / (1 + g["days_since_last_purchase"])).alias("recency_score"),
        (g["avg_basket_size"] * g["purchase_frequency"]).alias("avg_basket_size_purchase_frequency_interaction"))


def polynomial_features(spark: SparkSession, base_dir: str) -> DataFrame:
    df = profiles(spark, base_dir)
    x = [finite(F.col(c).cast("double")) for c in ("avg_basket_size", "loyalty_score", "purchase_frequency")]
    cols = [x[0].alias("p_x1"), x[1].alias("p_x2"), x[2].alias("p_x3")]
    for i in range(3):
        for j in range(i, 3):
            cols.append((x[i] * x[j]).alias(f"p_x{i + 1}_x{j + 1}"))
    return df.select("customer_id", *cols)
