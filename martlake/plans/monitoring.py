"""Model evaluation and monitoring over the scored-customer table:
metrics, curves, error analysis, batch performance, drift, degradation,
paired comparisons, retraining triggers and champion/challenger."""

from __future__ import annotations

import datetime as dt
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.functions.keys import finite
from martlake.functions.stats import chi2_sf, ks_pvalue, norm_cdf
from martlake.operators import metrics
from martlake.operators.ranking import exact_quantiles, two_sample_ks
from martlake.sources.readers import Tables

MODEL = ["model_name", "model_version"]
FEATURES = ["customer_age", "annual_income", "purchase_frequency", "avg_basket_size", "days_since_last_purchase",
            "loyalty_score", "seasonal_factor"]


def labelled(t: Tables) -> DataFrame:
    return t("model_scores").where(F.col("label").isNotNull())


def scored(t: Tables) -> DataFrame:
    """Labelled rows with a usable (non-NULL, non-NaN) probability."""
    return labelled(t).where(F.col("probability").isNotNull() & ~F.isnan("probability"))


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.class_metrics(metrics.binary_counts(labelled(Tables(spark, base_dir)), MODEL))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    c = metrics.binary_counts(labelled(Tables(spark, base_dir)), MODEL)
    cells = F.array(*[F.struct(F.lit(y).alias("label"), F.lit(p).alias("prediction"), F.col(k).alias("count"))
                      for y, p, k in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return c.select(*MODEL, F.inline(cells))


def roc_pr_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.roc_pr_auc(scored(Tables(spark, base_dir)), MODEL)


def roc_pr_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curves behind ``roc_pr_curves``, to choose a threshold from."""
    return metrics.roc_pr_points(scored(Tables(spark, base_dir)), MODEL)


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.regression_errors(scored(Tables(spark, base_dir)), MODEL, "label", "probability")


def misclassification_cost(spark: SparkSession, base_dir: str, fp_cost: int = 10, fn_cost: int = 50) -> DataFrame:
    c = metrics.binary_counts(labelled(Tables(spark, base_dir)), MODEL)
    total = F.col("fp") * fp_cost + F.col("fn") * fn_cost
    return c.select(*MODEL, F.col("n").alias("predictions"), F.col("fp").alias("false_positives"),
                    F.col("fn").alias("false_negatives"), total.cast("long").alias("total_cost"),
                    (total / F.col("n")).alias("cost_per_prediction"))


def confidence_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy by quartile of abs(probability - 0.5), quartile edges exact
    and right-closed."""
    s = scored(Tables(spark, base_dir)).withColumn("confidence", F.abs(F.col("probability") - 0.5))
    q = exact_quantiles(s, MODEL, "confidence", [0.25, 0.5, 0.75])
    j = s.join(q, MODEL)
    c = F.col("confidence")
    quart = F.when(c <= F.col("q_0"), 1).when(c <= F.col("q_1"), 2).when(c <= F.col("q_2"), 3).otherwise(4)
    return j.groupBy(*MODEL, quart.alias("quartile")).agg(
        F.count(F.lit(1)).alias("count"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("confidence").alias("mean_confidence"))


def error_analysis(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """The features whose mean differs most between wrongly and rightly
    classified rows of each model version."""
    t = Tables(spark, base_dir)
    prof = t("customer_profiles").select("customer_id", *[finite(F.col(f).cast("double")).alias(f) for f in FEATURES])
    j = labelled(t).select(*MODEL, "customer_id", (F.col("prediction") != F.col("label")).alias("wrong")).join(
        prof, "customer_id")
    long = j.select(*MODEL, "wrong", F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("v"))
                                                        for f in FEATURES])))
    g = long.groupBy(*MODEL, "feature").agg(F.avg(F.when(F.col("wrong"), F.col("v"))).alias("mean_wrong"),
                                            F.avg(F.when(~F.col("wrong"), F.col("v"))).alias("mean_right"))
    g = g.withColumn("gap", F.col("mean_wrong") - F.col("mean_right"))
    w = Window.partitionBy(*MODEL).orderBy(F.abs("gap").desc_nulls_last(), F.col("feature"))
    return g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        *MODEL, F.col("rank").cast("int"), "feature", "mean_wrong", "mean_right", "gap")


def batch_metrics(t: Tables) -> DataFrame:
    """Per labelled batch: accuracy, weighted F1 and confidence."""
    s = t("model_scores")
    conf = F.greatest(F.col("probability"), 1 - F.col("probability"))
    ok_p = F.col("probability").isNotNull() & ~F.isnan("probability")
    counts = s.where(F.col("label").isNotNull()).transform(lambda d: metrics.binary_counts(d, MODEL + ["batch_id"]))
    m = metrics.weighted_metrics(counts).join(counts.select(*MODEL, "batch_id", F.col("n").alias("labelled")),
                                              MODEL + ["batch_id"])
    c = s.groupBy(*MODEL, "batch_id").agg(F.avg(F.when(ok_p, conf)).alias("mean_confidence"),
                                          F.min(F.when(ok_p, conf)).alias("min_confidence"))
    return m.join(c, MODEL + ["batch_id"], "left")


def batch_performance(spark: SparkSession, base_dir: str, drop: float = 0.1) -> DataFrame:
    b = batch_metrics(Tables(spark, base_dir))
    w = Window.partitionBy(*MODEL).orderBy("batch_id")
    b = b.withColumn("batch_number", F.row_number().over(w))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first5 = F.col("batch_number") <= 5
    b = b.withColumns({"baseline_accuracy": F.avg(F.when(first5, F.col("accuracy"))).over(upto),
                       "baseline_f1": F.avg(F.when(first5, F.col("f1"))).over(upto)})
    alert = (F.col("accuracy") < F.col("baseline_accuracy") - drop) | (F.col("f1") < F.col("baseline_f1") - drop)
    return b.select(*MODEL, "batch_id", F.col("batch_number").cast("int"), "labelled", "accuracy", "f1",
                    "mean_confidence", "min_confidence", "baseline_accuracy", "baseline_f1", alert.alias("alert"))


def trend_of_last(df: DataFrame, by: list, order: str, value: str, n: int = 10) -> DataFrame:
    """Least-squares slope, mean and population deviation of ``value`` over
    the last ``n`` rows of each group (x = 0..n-1 in ``order``)."""
    w = Window.partitionBy(*by).orderBy(F.col(order).desc())
    last = df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    cnt = F.count(F.lit(1)).over(Window.partitionBy(*by))
    last = last.withColumn("x", (cnt - F.col("_r")).cast("double"))
    return last.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.regr_slope(value, "x").alias("slope"),
                                 F.avg(value).alias("mean"), F.stddev_pop(value).alias("std"))


def _trend_label(slope, up: float = 0.01):
    return F.when(slope > up, "improving").when(slope < -up, "declining").otherwise("stable")


def performance_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    b = batch_metrics(Tables(spark, base_dir))
    tr = trend_of_last(b, MODEL, "batch_id", "accuracy").where(F.col("_n") >= 10)
    return tr.select(*MODEL, "slope", F.col("mean").alias("mean_accuracy"), F.col("std").alias("std_accuracy"),
                     _trend_label(F.col("slope")).alias("trend"))


def _month_filter(col: str, year: int, month: int):
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))


def prediction_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """KS test and relative mean shift of predicted probabilities, October
    against December, per model version."""
    s = Tables(spark, base_dir)("model_scores").where(F.col("probability").isNotNull() & ~F.isnan("probability"))
    side = F.when(_month_filter("scored_at", 2024, 10), 1).when(_month_filter("scored_at", 2024, 12), 0)
    s = s.withColumn("side", side).where(F.col("side").isNotNull())
    ks = two_sample_ks(s, MODEL, "probability", "side")
    means = s.groupBy(*MODEL).agg(F.avg(F.when(F.col("side") == 1, F.col("probability"))).alias("mean_reference"),
                                  F.avg(F.when(F.col("side") == 0, F.col("probability"))).alias("mean_current"))
    j = ks.join(means, MODEL, "full")
    p = ks_pvalue(F.col("d"), F.col("n"), F.col("m"))
    shift = F.when(F.col("mean_reference") != 0,
                   (F.col("mean_current") - F.col("mean_reference")) / F.col("mean_reference"))
    out = j.select(*MODEL, F.col("d").alias("ks_statistic"), p.alias("ks_p_value"), "mean_reference", "mean_current",
                   shift.alias("mean_shift"))
    return out.withColumn("drift", F.coalesce(F.col("ks_p_value") < 0.05, F.lit(False))
                          | F.coalesce(F.abs(F.col("mean_shift")) > 0.2, F.lit(False)))


def first_per_pair(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("customer_id", "batch_id").orderBy("scored_at", "score_id")
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def paired_model_test(spark: SparkSession, base_dir: str, model: str = "high_value_clf",
                      champion: str = "v3", challenger: str = "v4") -> DataFrame:
    """McNemar test on correctness and a paired t statistic on absolute
    errors for customers and batches scored by both versions."""
    s = labelled(Tables(spark, base_dir)).where(F.col("model_name") == model)

    def side(v, tag):
        d = first_per_pair(s.where(F.col("model_version") == v))
        return d.select("customer_id", "batch_id", F.col("label").alias(f"y_{tag}"),
                        (F.col("prediction") == F.col("label")).alias(f"ok_{tag}"),
                        finite("probability").alias(f"p_{tag}"))

    j = side(champion, "a").join(side(challenger, "b"), ["customer_id", "batch_id"])
    d = F.abs(F.col("y_a") - F.col("p_a")) - F.abs(F.col("y_a") - F.col("p_b"))
    agg = j.agg(F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("ok_a") & ~F.col("ok_b")).alias("b"),
                F.count_if(~F.col("ok_a") & F.col("ok_b")).alias("c"), F.count(d).alias("t_pairs"),
                F.avg(d).alias("mean_difference"), F.stddev_samp(d).alias("_sd"))
    bc = F.col("b") + F.col("c")
    mc = F.when(bc == 0, F.lit(0.0)).otherwise(F.pow(F.abs(F.col("b") - F.col("c")) - 1, 2) / bc)
    return agg.select(
        "pairs", "b", "c", mc.alias("mcnemar"),
        F.when(bc == 0, F.lit(1.0)).otherwise(chi2_sf(mc, F.lit(1.0))).alias("p_value"), "t_pairs",
        "mean_difference",
        F.when(F.col("_sd") > 0, F.col("mean_difference") / (F.col("_sd") / F.sqrt("t_pairs"))).alias("t_statistic"))


def _between_days(col: str, start: dt.date, end: dt.date):
    return (F.col(col) >= F.lit(dt.datetime.combine(start, dt.time()))) & (
        F.col(col) < F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())))


def _bootstrap_p(pdf: pd.DataFrame) -> pd.DataFrame:
    """t-test between bootstrap accuracies of the two windows.  Resampling n
    rows with replacement from k correct ones draws the correct count from
    Binomial(n, k / n), so the replicates need only the two counts."""
    out = []
    for _, r in pdf.iterrows():
        seed = zlib.crc32(f"{r['model_name']}/{r['model_version']}".encode())
        rng = np.random.default_rng(seed)
        if r["base_rows"] < 2 or r["current_rows"] < 2:
            out.append(None)
            continue
        a = rng.binomial(int(r["base_rows"]), float(r["base_ok"]) / r["base_rows"], 1000) / r["base_rows"]
        b = rng.binomial(int(r["current_rows"]), float(r["cur_ok"]) / r["current_rows"], 1000) / r["current_rows"]
        se = np.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b))
        if se == 0:
            out.append(1.0 if a.mean() == b.mean() else 0.0)
            continue
        z = abs(a.mean() - b.mean()) / se
        from math import erfc, sqrt

        out.append(min(1.0, max(0.0, erfc(z / sqrt(2.0)))))
    return pd.DataFrame({"model_name": pdf["model_name"], "model_version": pdf["model_version"], "p_value": out})


def detect_degradation(spark: SparkSession, base_dir: str, base=(dt.date(2024, 10, 1), dt.date(2024, 10, 7)),
                       current=(dt.date(2024, 12, 25), dt.date(2024, 12, 31)), tolerance: float = 0.05,
                       min_rows: int = 100) -> DataFrame:
    s = labelled(Tables(spark, base_dir))
    side = F.when(_between_days("scored_at", *base), "base").when(_between_days("scored_at", *current), "current")
    s = s.withColumn("side", side).where(F.col("side").isNotNull())
    m = metrics.weighted_metrics(metrics.binary_counts(s, MODEL + ["side"]))
    n = s.groupBy(*MODEL, "side").agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_if(F.col("prediction") == F.col("label")).alias("ok"))
    names = ["accuracy", "precision", "recall", "f1"]
    long = m.select(*MODEL, "side", F.inline(F.array(*[F.struct(F.lit(x).alias("metric"), F.col(x).alias("v"))
                                                        for x in names])))
    wide = long.groupBy(*MODEL, "metric").agg(F.max(F.when(F.col("side") == "base", F.col("v"))).alias("base_value"),
                                              F.max(F.when(F.col("side") == "current", F.col("v"))).alias("current_value"))
    counts = n.groupBy(*MODEL).agg(
        F.coalesce(F.max(F.when(F.col("side") == "base", F.col("rows"))), F.lit(0)).alias("base_rows"),
        F.coalesce(F.max(F.when(F.col("side") == "current", F.col("rows"))), F.lit(0)).alias("current_rows"),
        F.coalesce(F.max(F.when(F.col("side") == "base", F.col("ok"))), F.lit(0)).alias("base_ok"),
        F.coalesce(F.max(F.when(F.col("side") == "current", F.col("ok"))), F.lit(0)).alias("cur_ok"))
    pv = counts.groupBy(*MODEL).applyInPandas(_bootstrap_p, "model_name string, model_version string, p_value double")
    out = wide.join(counts, MODEL).join(pv, MODEL, "left")
    drop = F.col("base_value") - F.col("current_value")
    degraded = F.coalesce((drop > tolerance) & (F.col("base_rows") >= min_rows) & (F.col("current_rows") >= min_rows),
                          F.lit(False))
    return out.select(*MODEL, "metric", F.col("base_rows").cast("long"), F.col("current_rows").cast("long"),
                      "base_value", "current_value", drop.alias("drop"), degraded.alias("degraded"), "p_value")


def retraining_triggers(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2024, 12, 31),
                        last_trained: dt.date = dt.date(2024, 10, 1), min_new_rows: int = 1000,
                        max_age_days: int = 30) -> DataFrame:
    """Reasons to retrain each model version: failed batch validation,
    degraded performance, enough new labelled rows, or age."""
    from martlake.plans.customers import validate_training_batch

    t = Tables(spark, base_dir)
    versions = t("model_scores").groupBy(*MODEL).agg(
        F.count_if(F.col("label").isNotNull()
                   & (F.col("scored_at") >= F.lit(dt.datetime.combine(last_trained, dt.time())))).alias("new_rows"))
    deg = detect_degradation(spark, base_dir).groupBy(*MODEL).agg(F.max(F.col("degraded").cast("int")).alias("_deg"))
    val = validate_training_batch(spark, base_dir).select(F.col("passed").alias("_passed"))
    days = (as_of - last_trained).days
    j = versions.join(deg, MODEL, "left").crossJoin(val)
    reasons = F.filter(F.array(
        F.when(~F.col("_passed"), F.lit("validation_failed")),
        F.when(F.col("_deg") == 1, F.lit("performance_degraded")),
        F.when(F.col("new_rows") >= min_new_rows, F.lit("new_data")),
        F.when(F.lit(days >= max_age_days), F.lit("schedule"))), lambda x: x.isNotNull())
    return j.select(*MODEL, "new_rows", F.lit(days).alias("days_since_training"), reasons.alias("reasons")).withColumn(
        "retrain", F.size("reasons") > 0)


def champion_challenger(spark: SparkSession, base_dir: str, model: str = "high_value_clf", champion: str = "v3",
                        margin: float = 0.02, gates=(0.8, 0.75, 0.75)) -> DataFrame:
    s = labelled(Tables(spark, base_dir)).where((F.col("model_name") == model) & _month_filter("scored_at", 2024, 12))
    c = metrics.binary_counts(s, ["model_version"])
    m = metrics.weighted_metrics(c).join(c.select("model_version", F.col("n").alias("rows")), "model_version")
    m = m.withColumns({
        "role": F.when(F.col("model_version") == champion, "champion").otherwise("challenger"),
        "passes_gates": (F.col("accuracy") >= gates[0]) & (F.col("precision") >= gates[1])
        & (F.col("recall") >= gates[2])})
    champ = m.where(F.col("role") == "champion").select(F.col("accuracy").alias("_champ"))
    best = m.where(F.col("role") == "challenger").orderBy(F.col("accuracy").desc(), "model_version").limit(1).select(
        F.col("model_version").alias("_best"))
    j = m.join(champ, F.lit(True), "left").join(best, F.col("model_version") == F.col("_best"), "left")
    rec = F.coalesce(F.col("_best").isNotNull() & (F.col("accuracy") > F.col("_champ") + margin)
                     & F.col("passes_gates"), F.lit(False))
    return j.select("model_version", "role", "rows", "accuracy", "precision", "recall", "passes_gates",
                    rec.alias("recommended"))


def baseline_bins(scores: DataFrame, bins: int = 10) -> DataFrame:
    """October probabilities per model version: range and bin shares."""
    oct_ = scores.where(_month_filter("scored_at", 2024, 10) & F.col("probability").isNotNull()
                        & ~F.isnan("probability"))
    rng = oct_.groupBy(*MODEL).agg(F.min("probability").alias("lo"), F.max("probability").alias("hi"))
    b = F.greatest(F.lit(1), F.ceil((F.col("probability") - F.col("lo")) / (F.col("hi") - F.col("lo")) * bins)).cast("int")
    shares = oct_.join(rng, MODEL).where(F.col("hi") > F.col("lo")).groupBy(*MODEL).agg(
        *[(F.count_if(b == i) / F.count(F.lit(1))).alias(f"r{i}") for i in range(1, bins + 1)])
    return rng.join(shares, MODEL, "left")


def psi_against(df: DataFrame, base: DataFrame, by: list, bins: int = 10) -> DataFrame:
    """PSI of each group's probabilities against the version baseline bins."""
    j = df.where(F.col("probability").isNotNull() & ~F.isnan("probability")).join(F.broadcast(base), MODEL)
    ok = (F.col("probability") >= F.col("lo")) & (F.col("probability") <= F.col("hi")) & (F.col("hi") > F.col("lo"))
    b = F.greatest(F.lit(1), F.ceil((F.col("probability") - F.col("lo")) / (F.col("hi") - F.col("lo")) * bins))
    g = j.where(ok).groupBy(*by).agg(*[F.count_if(b == i).alias(f"c{i}") for i in range(1, bins + 1)],
                                     *[F.first(f"r{i}").alias(f"r{i}") for i in range(1, bins + 1)])
    tot = sum(F.col(f"c{i}") for i in range(1, bins + 1))
    terms = [F.when((F.col(f"c{i}") > 0) & (F.col(f"r{i}") > 0),
                    (F.col(f"c{i}") / tot - F.col(f"r{i}")) * F.log(F.col(f"c{i}") / tot / F.col(f"r{i}")))
             .otherwise(F.lit(0.0)) for i in range(1, bins + 1)]
    return g.select(*by, F.when(tot > 0, sum(terms)).alias("psi"))


def model_monitoring_run(spark: SparkSession, base_dir: str, psi_alert: float = 0.2,
                         anomaly_alert: float = 0.15) -> DataFrame:
    """One monitoring pass over every labelled scoring batch: batch
    performance, prediction PSI against October, the share of the batch's
    customers flagged anomalous, and the alerts these raise after cooldown
    suppression."""
    from martlake.plans import alerts as alert_plans
    from martlake.plans.ml import anomaly_model

    t = Tables(spark, base_dir)
    scores = t("model_scores")
    perf = batch_performance(spark, base_dir)
    psi = psi_against(scores, baseline_bins(scores), MODEL + ["batch_id"])
    clean, score, cutoff, _ = anomaly_model(spark, base_dir)
    flags = score(clean).select("customer_id", (F.col("anomaly_score") > cutoff).alias("_flag"))
    rate = scores.join(flags, "customer_id").groupBy(*MODEL, "batch_id").agg(
        F.avg(F.col("_flag").cast("double")).alias("anomaly_rate"))
    times = scores.groupBy(*MODEL, "batch_id").agg(F.max("scored_at").alias("alert_time"))
    run = perf.join(psi, MODEL + ["batch_id"], "left").join(rate, MODEL + ["batch_id"], "left").join(
        times, MODEL + ["batch_id"])
    raised = run.select(*MODEL, "batch_id", "alert_time", F.inline(F.array(
        F.struct(F.lit("performance").alias("alert_type"), F.lit(None).cast("string").alias("feature_name"),
                 F.col("accuracy").alias("score"), F.col("alert").alias("_on"), F.lit(1).alias("_i")),
        F.struct(F.lit("drift").alias("alert_type"), F.lit("prediction").alias("feature_name"),
                 F.col("psi").alias("score"), F.coalesce(F.col("psi") > psi_alert, F.lit(False)).alias("_on"),
                 F.lit(2).alias("_i")),
        F.struct(F.lit("anomaly_rate").alias("alert_type"), F.lit(None).cast("string").alias("feature_name"),
                 F.col("anomaly_rate").alias("score"),
                 F.coalesce(F.col("anomaly_rate") > anomaly_alert, F.lit(False)).alias("_on"), F.lit(3).alias("_i")))))
    raised = raised.where("_on").select(
        (F.col("batch_id") * 10 + F.col("_i") + F.xxhash64("model_name", "model_version") % 1000 * 100000000)
        .alias("alert_id"), "alert_time", F.col("model_name"), "alert_type", "feature_name",
        F.lit("high").alias("severity"), "score", "model_version", "batch_id")
    emitted = alert_plans.suppress(raised.drop("model_version", "batch_id")).select("alert_id", F.lit(True).alias("_e"))
    al = raised.join(emitted, "alert_id", "left").groupBy(*MODEL, "batch_id").agg(
        F.array_sort(F.collect_list("alert_type")).alias("alerts_raised"),
        F.array_sort(F.collect_list(F.when(F.col("_e"), F.col("alert_type")))).alias("alerts_emitted"))
    return run.join(al, MODEL + ["batch_id"], "left").select(
        *MODEL, "batch_id", "batch_number", "labelled", "accuracy", "f1", "psi", "anomaly_rate",
        F.coalesce("alerts_raised", F.array().cast("array<string>")).alias("alerts_raised"),
        F.coalesce("alerts_emitted", F.array().cast("array<string>")).alias("alerts_emitted"))
