"""Quality rules: text statistics and robust multivariate outliers.

Every text gets a few counts.  Per language and source, a minimum covariance
determinant estimate describes the bulk of the transformed counts, and texts
far from it by Mahalanobis distance are rejected.  Rare sources are held against
their whole language, rare languages against all texts.  Everything is a column
expression or an aggregate; no group is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.joins import MAX_BROADCAST_ROWS, join_small
from martlake.session import cut_lineage, work_path

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Transformed statistics and the least standard deviation assumed for each:
#: most texts have no symbol or repeated line at all, which alone would make
#: any text that has one an outlier.
#: Shares are NULL, and unused, for texts without words.
FEATURES = {
    "log_words": (lambda: F.log("n_words"), 0.5),
    "log_word_length": (lambda: F.log(F.try_divide("word_chars", "n_words")), 0.1),
    "symbol_share": (lambda: F.sqrt(F.try_divide("n_symbols", "n_words")), 0.1),
    "log_dup_lines": (lambda: F.log1p("n_dup_lines"), 0.5),
    "repeat_share": (lambda: F.try_divide("n_repeat_words", "n_words"), 0.1),
}
GROUP = ["lang_key", "source_key"]
#: Median squared distance of five normal variables, and the value that one in a
#: million exceeds.
MEDIAN_DISTANCE, FAR_DISTANCE = 4.351, 35.888
#: Groups with fewer texts share the estimate of the next wider pool.
MIN_TEXTS = 50
#: Starts of each estimate at a random text, besides two at robust centres.
RANDOM_STARTS = 4
#: Steps for which all starts are followed, and the best ones followed further.
FIRST_STEPS, KEPT_STARTS = 2, 2
#: Layers of texts about an estimate for each doubling of the squared distance.
LAYERS = 64
#: A smaller fall of the log determinant counts as none.
LEAST_FALL = 1e-3


def with_text_counts(rows: DataFrame, text: Column) -> DataFrame:
    """``rows`` with ``COUNTS`` and ``base_failed``; NULL counts as no words.

    Three-word windows are compared by 64-bit hash within one text.
    """
    word = r"[^\x20\x09-\x0D]+"
    text = F.coalesce(text, F.lit(""))
    words = rows.withColumns({
        "_words": F.regexp_extract_all(text, F.lit(word), F.lit(0)),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(word)),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"),
    })
    windows = words.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.slice(F.transform("_words", lambda w, i: F.xxhash64(
            w, F.get("_words", i + 1), F.get("_words", i + 2))), F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
    })
    ordered = windows.withColumn("_ordered", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeated = ordered.withColumn("_repeated", F.filter("_ordered", lambda x, k: (
        (x["h"] == F.get("_ordered", k - 1)["h"]) | (x["h"] == F.get("_ordered", k + 1)["h"])))["i"])
    covered = F.array_distinct(F.concat(
        "_repeated", F.transform("_repeated", lambda i: i + 1), F.transform("_repeated", lambda i: i + 2)))
    counted = repeated.withColumn("n_repeat_words", F.coalesce(F.size(covered), F.lit(0)).cast("long"))
    counted = counted.withColumn("n_repeat_words", F.greatest("n_repeat_words", F.lit(0)))
    return (counted.drop("_words", "_lines", "_windows", "_ordered", "_repeated")
            .withColumn("base_failed", (F.col("n_words") < 50)
                        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))


def _with_distance(rows: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance from the joined estimate, by forward
    substitution with the Cholesky factor of its covariance."""
    names = list(FEATURES)
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"mean_{i}")
        for j in range(i):
            rest -= F.col(f"l_{i}_{j}") * F.col(f"_z{j}")
        rows = rows.withColumn(f"_z{i}", rest / F.col(f"l_{i}_{i}"))
    squares = [F.col(f"_z{i}") ** 2 for i in range(len(names))]
    return rows.withColumn("distance", sum(squares[1:], squares[0])).drop(*(f"_z{i}" for i in range(len(names))))


def _factorised(moments: DataFrame) -> DataFrame:
    """Replace the covariances ``c_i_j`` by their Cholesky factor ``l_i_j``."""
    size = len(FEATURES)
    for i in range(size):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest -= F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            moments = moments.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j
                                         else rest / F.col(f"l_{j}_{j}"))
    return moments.drop(*(f"c_{i}_{j}" for i in range(size) for j in range(i + 1)))


def _with_pool(rows: DataFrame) -> DataFrame:
    """Each row once per pool it belongs to: its group, its language, all."""
    return rows.select("*", F.posexplode(F.array(
        F.to_json(F.array("lang_key", "source_key")), F.to_json(F.array("lang_key")), F.lit("[]"))).alias("width", "pool"))


def choose_pools(counted: DataFrame) -> DataFrame:
    """``GROUP`` and the narrowest ``pool`` of ``MIN_TEXTS`` texts; all texts
    are a pool however few they are."""
    groups = _with_pool(counted.groupBy(*GROUP).agg(F.count("*").alias("n")))
    sizes = groups.groupBy("pool").agg(F.sum("n").alias("size"))
    wide_enough = (F.col("size") >= MIN_TEXTS) | (F.col("pool") == "[]")
    return cut_lineage(groups.join(sizes, "pool").where(wide_enough)
                       .groupBy(*GROUP).agg(F.min_by("pool", "width").alias("pool")))


def fit_core(counted: DataFrame) -> DataFrame:
    """The estimate that each language and source is held against.

    ``counted`` holds ``GROUP`` and ``FEATURES``.
    """
    chosen = choose_pools(counted)
    members = join_small(_with_pool(counted.select(*GROUP, *FEATURES)), chosen.select("pool").distinct(), ["pool"], "inner")
    return cut_lineage(chosen.join(fit_pools(cut_lineage(members.select("pool", *FEATURES))), "pool").drop("pool"))


def _starts(members: DataFrame) -> DataFrame:
    """First estimates of each pool: ``n``, ``start``, centre and spread.

    The centres are the medians, the middles of the shortest halves and a few
    random texts.  The shortest half of each variable gives its spread, which
    outliers of up to half of the pool cannot widen.
    """
    names, floors = list(FEATURES), [floor for _, floor in FEATURES.values()]
    ranks = F.array(*(F.lit(k / 20) for k in range(21)))
    values = F.struct(*names)
    pools = members.groupBy("pool").agg(
        F.count("*").alias("n"), *(F.percentile_approx(name, ranks).alias(f"q_{i}") for i, name in enumerate(names)),
        *(F.min_by(values, F.xxhash64(*names, F.lit(k))).alias(f"text_{k}") for k in range(RANDOM_STARTS)))
    for i in range(len(names)):
        halves = [F.struct((F.col(f"q_{i}")[k + 10] - F.col(f"q_{i}")[k]).alias("width"),
                           ((F.col(f"q_{i}")[k + 10] + F.col(f"q_{i}")[k]) / 2).alias("middle")) for k in range(11)]
        pools = pools.withColumn(f"half_{i}", F.array_min(F.array(*halves)))
    centres = [F.struct(*(F.col(f"q_{i}")[10].alias(name) for i, name in enumerate(names))),
               F.struct(*(F.col(f"half_{i}.middle").alias(name) for i, name in enumerate(names))),
               *(F.col(f"text_{k}") for k in range(RANDOM_STARTS))]
    return pools.select("*", F.posexplode(F.array(*centres)).alias("start", "centre")).select(
        "pool", "n", "start", *(F.col(f"centre.{name}").alias(f"mean_{i}") for i, name in enumerate(names)),
        *(((F.col(f"half_{i}.width") / 1.349) ** 2 + floors[i] ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
          for i in range(len(names)) for j in range(i + 1)))


def _step(members: DataFrame, core: DataFrame) -> DataFrame:
    """Estimate each pool and start again from its half nearest to the last one.

    Texts are summed up in thin layers about the last estimate, so that one
    aggregate serves both to find the half and to describe it.  The layer in
    which the half is reached counts in full.
    """
    names, floors = list(FEATURES), [floor for _, floor in FEATURES.values()]
    sums = {"m": F.lit(1), **{f"s_{i}": F.col(name) for i, name in enumerate(names)},
            **{f"p_{i}_{j}": F.col(names[i]) * F.col(names[j]) for i in range(len(names)) for j in range(i + 1)}}
    start = ["pool", "start", "n", "least"]
    layers = _with_distance(members.join(core, "pool")).groupBy(
        *start, F.floor(F.log2(F.greatest("distance", F.lit(1e-6))) * LAYERS).alias("layer")).agg(
        *(F.sum(value).alias(name) for name, value in sums.items()))
    inner = Window.partitionBy("pool", "start").orderBy("layer").rowsBetween(Window.unboundedPreceding, -1)
    half = layers.withColumn("inside", F.coalesce(F.sum("m").over(inner), F.lit(0))).where(
        F.col("inside") < (F.col("n") + len(names) + 1) / 2).groupBy(*start).agg(*(F.sum(c).alias(c) for c in sums))
    means = half.select(*start, "m", *(c for c in sums if c[0] == "p"),
                        *((F.col(f"s_{i}") / F.col("m")).alias(f"mean_{i}") for i in range(len(names))))
    return _factorised(means.select(
        *start, *(f"mean_{i}" for i in range(len(names))),
        *((F.col(f"p_{i}_{j}") / F.col("m") - F.col(f"mean_{i}") * F.col(f"mean_{j}")
           + (floors[i] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}") for i in range(len(names)) for j in range(i + 1))))


def fit_pools(members: DataFrame) -> DataFrame:
    """Minimum covariance determinant estimate of each pool.

    Each concentration step keeps the nearest half of a pool and estimates
    again, which does not raise the determinant.  All starts are followed for
    ``FIRST_STEPS``, the best ``KEPT_STARTS`` until no determinant falls any
    more; the smallest one gives the estimate.  ``members`` holds ``pool`` and
    ``FEATURES``.
    """
    log_det = 2 * sum((F.log(f"l_{i}_{i}") for i in range(1, len(FEATURES))), F.log("l_0_0"))
    core = cut_lineage(_factorised(_starts(members)).withColumn("least", F.lit(float("inf"))))
    small = F.broadcast if core.count() <= MAX_BROADCAST_ROWS else lambda rows: rows
    steps, fall = 0, 1.0
    while fall > LEAST_FALL:
        core = _step(members, small(core)).withColumn("fall", F.col("least") - log_det).withColumn(
            "least", F.least("least", log_det))
        steps += 1
        if steps == FIRST_STEPS:
            place = F.row_number().over(Window.partitionBy("pool").orderBy("least", "start"))
            core = core.withColumn("place", place).where(F.col("place") <= KEPT_STARTS).drop("place")
        core = cut_lineage(core)
        fall = core.agg(F.max("fall")).first()[0] or 0.0
        core = core.drop("fall")
    best = cut_lineage(core.groupBy("pool").agg(F.min_by(F.struct(*core.drop("pool").columns), log_det).alias("best"))
                       .select("pool", "best.*").drop("start", "n", "least"))
    spread = _with_distance(members.join(small(best), "pool")).groupBy("pool").agg(
        F.percentile_approx("distance", F.lit(0.5)).alias("median"))
    # the core is narrower than the pool it stands for; the median distance says by how much
    scale = F.greatest(F.col("median") / MEDIAN_DISTANCE, F.lit(1.0))
    return best.join(spread.select("pool", (scale * FAR_DISTANCE).alias("far")), "pool")


def with_features(rows: DataFrame, lang: Column, source: Column) -> DataFrame:
    return rows.withColumns({
        "lang_key": F.coalesce(lang, F.lit("")), "source_key": F.coalesce(source, F.lit("")),
        **{name: make() for name, (make, _) in FEATURES.items()}})


def with_verdict(featured: DataFrame, core: DataFrame) -> DataFrame:
    """Add ``distance`` (infinite where ``base_failed``), ``far`` and ``kept``."""
    judged = _with_distance(join_small(featured, core, GROUP))
    judged = judged.withColumns({
        "distance": F.when(F.col("base_failed"), F.lit(float("inf"))).otherwise(F.coalesce("distance", F.lit(0.0))),
        "far": F.coalesce("far", F.lit(FAR_DISTANCE))})
    return judged.withColumn("kept", F.col("distance") <= F.col("far"))


def _counted(documents: DataFrame) -> DataFrame:
    rows = documents.select("doc_id", "lang", "source", F.col("text").alias("_text"))
    return with_features(with_text_counts(rows, F.col("_text")).drop("_text"), F.col("lang"), F.col("source"))


def judge_quality(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: its counts, ``base_failed``, ``kept``.

    Texts that fail the base rules take no part in the estimates.  NULL
    languages and sources form groups of their own; repeated rows are judged
    alike; an empty table gives an empty result.
    """
    counted = cut_lineage(_counted(documents).drop("lang", "source"))
    judged = with_verdict(counted, fit_core(counted.where("NOT base_failed")))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "distance")


def keep_good_quality(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the quality rules keep, columns unchanged.

    Counting takes most of the time, so rows are stored once with their counts,
    for the estimate and for the verdict.  Texts are not shuffled, and rows with
    a repeated or missing id are told apart.
    """
    rows = documents.select(F.struct("*").alias("_row"))
    featured = with_features(with_text_counts(rows, F.col("_row.text")), F.col("_row.lang"), F.col("_row.source"))
    path = work_path(documents.sparkSession, "text_counts", fresh=True)
    featured.select("_row", *GROUP, *FEATURES, "base_failed").write.parquet(path)
    counted = documents.sparkSession.read.parquet(path)
    core = fit_core(counted.where("NOT base_failed").select(*GROUP, *FEATURES))
    return with_verdict(counted, core).where("kept").select("_row.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{base_dir}/documents.parquet"))
