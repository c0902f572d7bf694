"""A/B experiment analysis over the exposure and outcome event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.functions.stats import chi2_sf, norm_cdf
from martlake.session import cut_lineage
from martlake.sources.readers import Tables

# Planned traffic split of each experiment, variants in assignment order.
SPLITS = {
    "exp_checkout_banner": [("control", 0.5), ("treatment", 0.5)],
    "exp_reco_ranker": [("control", 0.7), ("treatment", 0.3)],
    "exp_free_delivery": [("control", 0.34), ("variant_a", 0.33), ("variant_b", 0.33)],
}
CONTROL = "control"
Z_ALPHA = 1.959963984540054  # two-sided 0.05
Z_POWER = 0.8416212335729143  # power 0.8
OUTCOME_WINDOW_SECONDS = 60


def check_splits(splits: dict) -> None:
    for exp, parts in splits.items():
        if abs(sum(s for _, s in parts) - 1.0) > 0.001:
            raise ValueError(f"traffic shares of {exp} do not sum to 1")


def hash_ratio(c) -> F.Column:
    """(full 128-bit MD5 of the text as an unsigned integer mod 10000) /
    10000.  The 32 hex digits are read as four 32-bit chunks combined with
    their powers of 16 reduced mod 10000, so no arithmetic overflows."""
    h = F.md5(c)
    parts = [F.conv(F.substring(h, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    return ((parts[0] * 336 + parts[1] * 1616 + parts[2] * 7296 + parts[3]) % 10000) / 10000.0


def assigned_variant(ratio, splits: dict = SPLITS) -> F.Column:
    check_splits(splits)
    expr = None
    for exp, parts in splits.items():
        cum, inner = 0.0, None
        for variant, share in parts:
            cum += share
            cond = ratio <= F.lit(cum)
            inner = F.when(cond, variant) if inner is None else inner.when(cond, variant)
        inner = inner.otherwise(F.lit(parts[-1][0]))
        expr = (F.when(F.col("experiment_id") == exp, inner) if expr is None
                else expr.when(F.col("experiment_id") == exp, inner))
    return expr


def events(t: Tables) -> DataFrame:
    """Exactly one row per event id (copies of an event are identical)."""
    return t("experiment_events").dropDuplicates(["event_id"])


def assign_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    exp = t("experiment_events").where(F.col("event_type") == "exposure")
    per_user = exp.groupBy("experiment_id", "user_id").agg(F.collect_set("variant").alias("_logged"),
                                                           F.max(F.col("variant").isNull().cast("int")).alias("_nv"))
    r = per_user.withColumn("ratio", hash_ratio(F.col("user_id")))
    r = r.withColumn("assigned_variant", assigned_variant(F.col("ratio")))
    consistent = (F.size("_logged") == 1) & (F.col("_logged")[0] == F.col("assigned_variant")) & (F.col("_nv") == 0)
    return r.select("experiment_id", "user_id", "ratio", "assigned_variant",
                    F.coalesce(consistent, F.lit(False)).alias("logged_consistent"))


def attach(ev: DataFrame, window_seconds: int = OUTCOME_WINDOW_SECONDS) -> DataFrame:
    """Each outcome goes to the first recorded exposure of the same user and
    experiment within ``window_seconds`` (strictly); the last recorded
    outcome of an exposure wins.  The join key includes a minute bucket, so
    a user with very many events never produces all pairs: an outcome only
    meets exposures of its own and the two neighbouring buckets."""
    exp = ev.where(F.col("event_type") == "exposure")
    out = ev.where(F.col("event_type") == "outcome")
    us = 1_000_000
    e = exp.select("event_id", "experiment_id", "user_id", "variant", "event_time", "prediction",
                   F.col("received_at").alias("e_received"),
                   F.floor(F.unix_micros("event_time") / (window_seconds * us)).alias("bucket"))
    o = out.select(F.col("event_id").alias("o_id"), F.col("experiment_id").alias("o_exp"),
                   F.col("user_id").alias("o_user"), F.col("event_time").alias("o_time"),
                   F.col("received_at").alias("o_received"), "outcome",
                   F.explode(F.array(*[F.floor(F.unix_micros("event_time") / (window_seconds * us)) + k
                                       for k in (-1, 0, 1)])).alias("o_bucket"))
    cand = e.join(o, (e.experiment_id == o.o_exp) & (e.user_id == o.o_user) & (e.bucket == o.o_bucket)
                  & (F.abs(F.unix_micros("event_time") - F.unix_micros("o_time")) < window_seconds * us))
    first_exp = Window.partitionBy("o_id").orderBy("e_received", "event_id")
    chosen = cand.withColumn("_r", F.row_number().over(first_exp)).where("_r = 1")
    last_out = Window.partitionBy("event_id").orderBy(F.col("o_received").desc(), F.col("o_id").desc())
    best = chosen.withColumn("_r2", F.row_number().over(last_out)).where("_r2 = 1").select(
        "event_id", "outcome", F.col("o_id").alias("outcome_event_id"))
    return exp.select("event_id", "experiment_id", "user_id", "variant", "event_time", "prediction").join(
        best, "event_id", "left")


def attach_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return attach(events(Tables(spark, base_dir)))


def metrics_by_variant(att: DataFrame) -> DataFrame:
    known = F.col("outcome").isNotNull()
    conv = known & (F.col("outcome") > 0)
    right = F.coalesce((F.col("prediction") >= 0.5) == (F.col("outcome") > 0), F.lit(False))
    g = att.groupBy("experiment_id", "variant").agg(
        F.count(F.lit(1)).alias("exposures"), F.countDistinct("user_id").alias("users"),
        F.count_if(known).alias("known"), F.count_if(conv).alias("conversions"),
        F.avg(F.when(known, right.cast("double"))).alias("accuracy"))
    rate = F.try_divide(F.col("conversions").cast("double"), F.col("known").cast("double"))
    half = 1.96 * F.sqrt(rate * (1 - rate) / F.col("known"))
    return g.withColumn("conversion_rate", rate).select(
        "experiment_id", "variant", "exposures", "users", "known", "conversions", "conversion_rate",
        (F.col("conversion_rate") - half).alias("ci_low"), (F.col("conversion_rate") + half).alias("ci_high"),
        "accuracy")


def variant_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics_by_variant(attach(events(Tables(spark, base_dir))))


def arms(att: DataFrame) -> DataFrame:
    """Known-outcome counts per arm joined to the control arm of the same
    experiment, with the experiment's known total."""
    k = att.where(F.col("outcome").isNotNull()).groupBy("experiment_id", "variant").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") > 0).alias("x"))
    tot = k.groupBy("experiment_id").agg(F.sum("n").alias("experiment_known"))
    ctl = k.where(F.col("variant") == CONTROL).select("experiment_id", F.col("n").alias("nc"), F.col("x").alias("xc"))
    v = k.where(F.col("variant") != CONTROL).select("experiment_id", "variant", F.col("n").alias("nv"),
                                                     F.col("x").alias("xv"))
    j = v.join(ctl, "experiment_id", "left").join(tot, "experiment_id")
    return j.withColumns({"pc": F.try_divide(F.col("xc").cast("double"), F.col("nc").cast("double")),
                          "pv": F.try_divide(F.col("xv").cast("double"), F.col("nv").cast("double"))})


def significance(a: DataFrame, min_total: int = 30, min_arm: int = 15) -> DataFrame:
    n = (F.col("nv") + F.col("nc")).cast("double")
    cells = [(F.col("xv"), F.col("nv"), F.col("xv") + F.col("xc")),
             (F.col("nv") - F.col("xv"), F.col("nv"), n - F.col("xv") - F.col("xc")),
             (F.col("xc"), F.col("nc"), F.col("xv") + F.col("xc")),
             (F.col("nc") - F.col("xc"), F.col("nc"), n - F.col("xv") - F.col("xc"))]
    exps = [row * col / n for _, row, col in cells]
    chi = None
    for (obs, _, _), e in zip(cells, exps):
        term = F.pow(F.greatest(F.lit(0.0), F.abs(obs - e) - 0.5), 2) / e
        chi = term if chi is None else chi + term
    any_zero = F.greatest(*[(e == 0).cast("int") for e in exps]) == 1
    enough = (F.col("experiment_known") >= min_total) & (F.coalesce(F.col("nc"), F.lit(0)) >= min_arm) & (
        F.col("nv") >= min_arm)
    valid = enough & ~F.coalesce(any_zero, F.lit(True))
    chi2 = F.when(valid, chi)
    out = a.select("experiment_id", "variant", F.col("nc").alias("n_control"), F.col("nv").alias("n_variant"),
                   F.col("pc").alias("rate_control"), F.col("pv").alias("rate_variant"),
                   (F.col("pv") - F.col("pc")).alias("abs_lift"), chi2.alias("chi2"), enough.alias("enough"))
    out = out.withColumn("p_value", F.when(F.col("chi2").isNotNull(), chi2_sf(F.col("chi2"), F.lit(1.0))))
    return out.withColumn("significant", F.coalesce(F.col("enough") & (F.col("p_value") < 0.05), F.lit(False))) \
        .select("experiment_id", "variant", "n_control", "n_variant", "rate_control", "rate_variant", "abs_lift",
                "chi2", "p_value", F.coalesce("enough", F.lit(False)).alias("enough"), "significant")


def variant_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    return significance(arms(attach(events(Tables(spark, base_dir)))))


def lift_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    a = arms(attach(events(Tables(spark, base_dir))))
    pc, pv, nc, nv = F.col("pc"), F.col("pv"), F.col("nc").cast("double"), F.col("nv").cast("double")
    p = (F.col("xc") + F.col("xv")) / (nc + nv)
    se0 = F.sqrt(p * (1 - p) * (1 / nc + 1 / nv))
    z = F.when(se0 > 0, (pv - pc) / se0)
    se = F.sqrt(pc * (1 - pc) / nc + pv * (1 - pv) / nv)
    return a.select("experiment_id", "variant", z.alias("z"),
                    F.when(z.isNotNull(), 2 * (1 - norm_cdf(F.abs(z)))).alias("p_value"),
                    F.when(pc != 0, (pv - pc) / pc).alias("relative_lift"),
                    ((pv - pc) - 1.96 * se).alias("ci_low"), ((pv - pc) + 1.96 * se).alias("ci_high"))


def effects(a: DataFrame) -> DataFrame:
    nc, nv = F.col("nc").cast("double"), F.col("nv").cast("double")
    mc, mv = F.col("pc"), F.col("pv")
    sc2 = F.when(nc > 1, mc * (1 - mc) * nc / (nc - 1))
    sv2 = F.when(nv > 1, mv * (1 - mv) * nv / (nv - 1))
    sd = F.sqrt(((nc - 1) * sc2 + (nv - 1) * sv2) / (nc + nv - 2))
    d = F.when(sd > 0, (mv - mc) / sd)
    power = norm_cdf(F.abs(d) * F.sqrt(nc * nv / (nc + nv)) - 1.96)
    delta = mv - mc
    req = F.when(delta != 0, F.ceil(2 * (Z_ALPHA + Z_POWER) ** 2 * mc * (1 - mc) / (delta * delta))).cast("long")
    return a.select("experiment_id", "variant", d.alias("cohens_d"), F.when(d.isNotNull(), power).alias("power"),
                    req.alias("required_n"))


def effect_and_power(spark: SparkSession, base_dir: str) -> DataFrame:
    return effects(arms(attach(events(Tables(spark, base_dir)))))


def experiment_decision(spark: SparkSession, base_dir: str, min_effect: float = 0.02, min_power: float = 0.8,
                        min_rows: int = 1000) -> DataFrame:
    a = cut_lineage(arms(attach(events(Tables(spark, base_dir)))))
    j = significance(a).join(effects(a), ["experiment_id", "variant"]).join(
        a.select("experiment_id", "variant", "experiment_known"), ["experiment_id", "variant"])
    j = j.withColumns({
        "meaningful": F.coalesce(F.abs("cohens_d") >= min_effect, F.lit(False)),
        "powered": F.coalesce(F.col("power") >= min_power, F.lit(False)),
        "adequate": F.col("experiment_known") >= min_rows,
        "improvement": F.col("abs_lift")})
    j = j.withColumn("score", 0.4 * F.col("significant").cast("double") + 0.3 * F.col("meaningful").cast("double")
                     + 0.2 * F.col("powered").cast("double") + 0.1 * F.col("adequate").cast("double"))
    qual = F.col("significant") & F.col("meaningful") & F.col("powered") & F.col("adequate") & (
        F.col("improvement") > 0)
    g = j.groupBy("experiment_id").agg(
        F.max(F.coalesce((F.col("improvement") > 0) & (F.col("score") > 0.5), F.lit(False)).cast("int")).alias("_cont"),
        F.max("score").alias("best_score"))
    # ties on score go to the smallest variant name
    best = j.where(qual).withColumn("_r", F.row_number().over(
        Window.partitionBy("experiment_id").orderBy(F.col("score").desc(), "variant"))).where("_r = 1").select(
        "experiment_id", F.col("variant").alias("_pick"))
    g = g.join(best, "experiment_id", "left")
    decision = F.when(F.col("_pick").isNotNull(), "deploy_treatment").when(F.col("_cont") == 1,
                                                                            "continue_experiment").otherwise(
        "keep_control")
    return g.select("experiment_id", decision.alias("decision"), F.col("_pick").alias("recommended_variant"),
                    "best_score")


def experiment_health(spark: SparkSession, base_dir: str, max_hours: float = 720.0, tolerance: float = 0.1,
                      max_spread: float = 0.2) -> DataFrame:
    att = cut_lineage(attach(events(Tables(spark, base_dir))))
    m = metrics_by_variant(att)
    planned = spark.createDataFrame([(e, v, s) for e, parts in SPLITS.items() for v, s in parts],
                                    "experiment_id string, variant string, planned double")
    tot = att.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("exposures"),
        ((F.unix_micros(F.max("event_time")) - F.unix_micros(F.min("event_time"))) / 3.6e9).alias("duration_hours"))
    shares = m.select("experiment_id", "variant", "exposures").join(F.broadcast(planned), ["experiment_id", "variant"],
                                                                    "full")
    shares = shares.join(tot.select("experiment_id", F.col("exposures").alias("_t")), "experiment_id")
    off = F.abs(F.coalesce(F.col("exposures"), F.lit(0)) / F.col("_t") - F.coalesce(F.col("planned"), F.lit(0.0)))
    split_issues = shares.groupBy("experiment_id").agg(
        F.collect_list(F.when(off > tolerance, F.concat(F.lit("split:"), F.col("variant")))).alias("_split"))
    spread = m.groupBy("experiment_id").agg(F.stddev_pop("conversion_rate").alias("_spread"))
    j = tot.join(split_issues, "experiment_id", "left").join(spread, "experiment_id", "left")
    issues = F.array_sort(F.concat(
        F.coalesce(F.col("_split"), F.array().cast("array<string>")),
        F.when(F.col("_spread") > max_spread, F.array(F.lit("spread"))).otherwise(F.array().cast("array<string>")),
        F.when(F.col("duration_hours") > max_hours, F.array(F.lit("overrun"))).otherwise(
            F.array().cast("array<string>"))))
    return j.select("experiment_id", "exposures", "duration_hours", issues.alias("issues")).withColumn(
        "health_score", F.greatest(F.lit(0.0), 1 - 0.2 * F.size("issues")))


def business_ratios(spark: SparkSession, base_dir: str, cost_per_exposure: float = 0.05) -> DataFrame:
    """Conversion rate, return on investment and margin per experiment
    variant: revenue is the sum of purchase-valued outcomes (above 1), cost
    the exposures times ``cost_per_exposure``; ratios fall back to 0."""
    att = attach(events(Tables(spark, base_dir)))
    g = att.groupBy("experiment_id", "variant").agg(
        F.count(F.lit(1)).alias("exposures"), F.count_if(F.col("outcome") > 0).alias("conversions"),
        F.coalesce(F.sum(F.when(F.col("outcome") > 1, F.col("outcome"))), F.lit(0.0)).alias("revenue"))
    g = g.withColumn("cost", F.col("exposures") * cost_per_exposure)

    def r(a, b):
        return F.coalesce(F.try_divide(a, b), F.lit(0.0))

    return g.select("experiment_id", "variant", "exposures", "conversions", "revenue", "cost",
                    r(F.col("conversions").cast("double"), F.col("exposures").cast("double")).alias("conversion_rate"),
                    r(F.col("revenue") - F.col("cost"), F.col("cost")).alias("roi"),
                    r(F.col("revenue") - F.col("cost"), F.col("revenue")).alias("margin"))
