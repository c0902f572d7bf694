"""Customer models: feature matrix, feature selection, candidate training,
tuning, learning curves, scoring, the production run, anomaly detection and
per-sale features.  Training runs on Spark ML; only fitted parameters and
metric values reach the driver."""

from __future__ import annotations

import datetime as dt
import hashlib
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, NaiveBayes, RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.functions.keys import finite
from martlake.operators.features import NUMERIC, FeatureFit, fit_features, md5_bucket, split_column
from martlake.operators.forests import grid_accuracy, read_forest
from martlake.operators.ranking import exact_quantiles
from martlake.plans import star
from martlake.session import work_path
from martlake.sources.readers import Tables

SEED = 42


def _profiles(spark, base_dir):
    return Tables(spark, base_dir)("customer_profiles").withColumn("split", split_column())


def matrix(spark: SparkSession, base_dir: str, label: str = "target_high_value") -> tuple[DataFrame, FeatureFit]:
    p = _profiles(spark, base_dir)
    fit = fit_features(p.where(F.col("split") == "train"))
    m = fit.transform(p, label=label, keep=("customer_id", "split"))
    return m, fit


def customer_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    m, _ = matrix(spark, base_dir)
    return m.select("customer_id", "split", "features", F.col("label").cast("int"))


def select_k_best(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """One-way ANOVA F of every feature against the label on train rows,
    from grouped sums and sums of squares."""
    m, fit = matrix(spark, base_dir)
    names = fit.feature_names()
    tr = m.where(F.col("split") == "train").select("label", F.posexplode("features").alias("i", "x"))
    g = tr.groupBy("i", "label").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("s"),
                                     F.sum(F.col("x") * F.col("x")).alias("ss"))
    tot = g.groupBy("i").agg(F.sum("n").alias("tot_n"), F.sum("s").alias("tot_s"), F.count(F.lit(1)).alias("k"))
    j = g.join(tot, "i")
    between = F.sum(F.col("n") * F.pow(F.col("s") / F.col("n") - F.col("tot_s") / F.col("tot_n"), 2))
    within = F.sum(F.col("ss") - F.col("s") * F.col("s") / F.col("n"))
    a = j.groupBy("i", "tot_n", "k").agg(between.alias("b"), within.alias("w"))
    fscore = F.when(F.col("w") > 1e-12,
                    (F.col("b") / (F.col("k") - 1)) / (F.col("w") / (F.col("tot_n") - F.col("k"))))
    name_map = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(i), F.lit(n))])
    s = a.select(name_map[F.col("i")].alias("feature"), fscore.alias("f_score"))
    w = Window.orderBy(F.col("f_score").desc_nulls_last(), F.col("feature"))
    return s.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "rank", "feature", "f_score")


def _vec(df: DataFrame) -> DataFrame:
    return df.withColumn("fv", array_to_vector("features"))


REGRESSORS = {
    "linear": lambda: LinearRegression(featuresCol="fv", labelCol="label"),
    "ridge": lambda: LinearRegression(featuresCol="fv", labelCol="label", regParam=1.0, elasticNetParam=0.0),
    "lasso": lambda: LinearRegression(featuresCol="fv", labelCol="label", regParam=1.0, elasticNetParam=1.0),
    "elastic_net": lambda: LinearRegression(featuresCol="fv", labelCol="label", regParam=1.0, elasticNetParam=0.5),
    "decision_tree": lambda: DecisionTreeRegressor(featuresCol="fv", labelCol="label", maxDepth=6, seed=SEED),
    "random_forest": lambda: RandomForestRegressor(featuresCol="fv", labelCol="label", numTrees=50, maxDepth=8,
                                                   seed=SEED),
    "gradient_boosting": lambda: GBTRegressor(featuresCol="fv", labelCol="label", maxIter=50, maxDepth=4, seed=SEED),
}


def _model_dir(spark: SparkSession, base_dir: str, what: str) -> str:
    tag = hashlib.md5(base_dir.encode()).hexdigest()[:10]
    return work_path(spark, "models", tag, what)


def _parallel(fn, items, workers: int = 4):
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, items))


def train_sales_regressors(spark: SparkSession, base_dir: str, save: bool = True) -> DataFrame:
    m, _ = matrix(spark, base_dir, label="target_sales")
    data = _vec(m.withColumn("label", F.col("label").cast("double"))).cache()
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    ev = RegressionEvaluator(predictionCol="prediction", labelCol="label", metricName="r2")
    out_dir = _model_dir(spark, base_dir, "regressors") if save else None

    def run(name):
        model = REGRESSORS[name]().fit(train)
        if out_dir:
            model.write().overwrite().save(f"{out_dir}/{name}")
        return name, ev.evaluate(model.transform(train)), ev.evaluate(model.transform(test))

    rows = _parallel(run, list(REGRESSORS))
    data.unpersist()
    res = spark.createDataFrame(rows, "model string, train_r2 double, valid_r2 double")
    w = Window.orderBy(F.col("valid_r2").desc(), "model")
    return res.withColumn("gap", F.col("train_r2") - F.col("valid_r2")).withColumn(
        "rank", F.row_number().over(w).cast("int"))


CLASSIFIERS = {
    "logistic_regression": lambda n: LogisticRegression(featuresCol="fv", labelCol="label", maxIter=100),
    "decision_tree": lambda n: DecisionTreeClassifier(featuresCol="fv", labelCol="label", maxDepth=6, seed=SEED),
    "random_forest": lambda n: RandomForestClassifier(featuresCol="fv", labelCol="label", numTrees=100, maxDepth=8,
                                                      seed=SEED),
    "gradient_boosting": lambda n: GBTClassifier(featuresCol="fv", labelCol="label", maxIter=50, maxDepth=4, seed=SEED),
    "linear_svm": lambda n: LinearSVC(featuresCol="fv", labelCol="label", maxIter=100),
    "naive_bayes": lambda n: NaiveBayes(featuresCol="fv", labelCol="label", modelType="gaussian"),
    "mlp": lambda n: MultilayerPerceptronClassifier(featuresCol="fv", labelCol="label", layers=[n, 16, 2],
                                                    maxIter=200, seed=SEED),
}


def _class1_score(pred: DataFrame) -> DataFrame:
    if "probability" in pred.columns:
        return pred.withColumn("score", vector_to_array("probability")[1])
    return pred.withColumn("score", vector_to_array("rawPrediction")[1])


def fit_classifiers(spark: SparkSession, base_dir: str, names=None, out_dir: str | None = None):
    m, fit = matrix(spark, base_dir)
    data = _vec(m.withColumn("label", F.col("label").cast("double"))).cache()
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    n = len(fit.feature_names())
    acc = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy")
    f1 = MulticlassClassificationEvaluator(labelCol="label", metricName="f1")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score", metricName="areaUnderROC")

    def run(name):
        model = CLASSIFIERS[name](n).fit(train)
        if out_dir:
            model.write().overwrite().save(f"{out_dir}/{name}")
        pred = _class1_score(model.transform(test)).cache()
        res = (name, acc.evaluate(pred), f1.evaluate(pred), auc.evaluate(pred))
        pred.unpersist()
        return res

    rows = _parallel(run, list(names or CLASSIFIERS))
    data.unpersist()
    return rows, fit


def _ranked_classifiers(spark, rows) -> DataFrame:
    res = spark.createDataFrame(rows, "model string, valid_accuracy double, valid_f1 double, valid_auc double")
    w = Window.orderBy(F.col("valid_accuracy").desc(), "model")
    return res.withColumn("rank", F.row_number().over(w).cast("int"))


def train_high_value_classifiers(spark: SparkSession, base_dir: str, save: bool = True) -> DataFrame:
    out_dir = _model_dir(spark, base_dir, "classifiers") if save else None
    rows, fit = fit_classifiers(spark, base_dir, out_dir=out_dir)
    if out_dir:
        fit.save(spark, f"{out_dir}/_features")
        # scoring needs probabilities, which the margin of a support vector machine is not
        best = min((r for r in rows if r[0] != "linear_svm"), key=lambda r: (-r[1], r[0]))[0]
        spark.createDataFrame([(best,)], "model string").coalesce(1).write.mode("overwrite").json(f"{out_dir}/_best")
    return _ranked_classifiers(spark, rows)


def _folds(spark, base_dir) -> DataFrame:
    """Train rows with their fold, dealt out over all cores however few files
    hold them.  Customers alike lie together: they take the same way down a
    tree, which keeps its counts in the processor's cache."""
    m, _ = matrix(spark, base_dir)
    tr = _vec(m.where(F.col("split") == "train")).select(
        "customer_id", md5_bucket(F.col("customer_id"), 5).alias("fold"), F.col("label").cast("double"), "features", "fv")
    parts = max(spark.sparkContext.defaultParallelism, tr.rdd.getNumPartitions())
    alike = [F.col("features")[i] > 0 for i in range(len(NUMERIC))]
    return tr.repartition(parts, "customer_id").sortWithinPartitions(*alike, "customer_id").drop("features").cache()


def _forest(trees: int, depth: int) -> RandomForestClassifier:
    # rows keep their place in every tree instead of walking down from the root at each level
    return RandomForestClassifier(featuresCol="fv", labelCol="label", numTrees=trees, maxDepth=depth, seed=SEED,
                                  cacheNodeIds=True, checkpointInterval=-1)


def tune_classifier(spark: SparkSession, base_dir: str, trees=(20, 50, 100), depths=(5, 10),
                    save: bool = True) -> DataFrame:
    """Five-fold grid search of a random forest; folds from the MD5 bucket.
    Each fold fits the largest forest, which holds those of all settings."""
    data = _folds(spark, base_dir)
    out_dir = work_path(spark, "tuning", fresh=True)

    def run(k):
        path = f"{out_dir}/fold_{k}"
        _forest(max(trees), max(depths)).fit(data.where(F.col("fold") != k)).write().save(path)
        found = grid_accuracy(read_forest(spark, path), data.where(F.col("fold") == k), trees, depths)
        return [(t, d, k, a) for (t, d), a in found.items()]

    # two at a time, as each keeps its draws and places of every row in memory
    rows = [r for found in _parallel(run, range(5), workers=2) for r in found]
    res = spark.createDataFrame(rows, "num_trees int, max_depth int, fold int, accuracy double")
    g = res.groupBy("num_trees", "max_depth").agg(F.avg("accuracy").alias("mean_accuracy"),
                                                  F.stddev_pop("accuracy").alias("std_accuracy"))
    best = sorted(((t, d, sum(r[3] for r in rows if r[0] == t and r[1] == d) / 5) for t in trees for d in depths),
                  key=lambda x: (-x[2], x[0], x[1]))[0]
    if save:
        _forest(best[0], best[1]).fit(data).write().overwrite().save(_model_dir(spark, base_dir, "tuned_random_forest"))
    data.unpersist()
    return g.withColumn("best", (F.col("num_trees") == best[0]) & (F.col("max_depth") == best[1]))


def learning_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated logistic regression accuracy by training size."""
    data = _folds(spark, base_dir).withColumn("bucket", md5_bucket(F.col("customer_id"), 100))
    acc = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy")
    jobs = [(p, k) for p in range(10, 101, 10) for k in range(5)]

    def run(job):
        p, k = job
        tr = data.where((F.col("fold") != k) & (F.col("bucket") < p))
        va = data.where(F.col("fold") == k)
        model = LogisticRegression(featuresCol="fv", labelCol="label", maxIter=100).fit(tr)
        return p / 100.0, k, tr.count(), acc.evaluate(model.transform(tr)), acc.evaluate(model.transform(va))

    rows = _parallel(run, jobs)
    data.unpersist()
    res = spark.createDataFrame(rows, "fraction double, fold int, n long, tr double, va double")
    return res.groupBy("fraction").agg(F.sum("n").alias("train_rows"), F.avg("tr").alias("train_accuracy"),
                                       F.avg("va").alias("valid_accuracy"), F.stddev_pop("tr").alias("train_std"),
                                       F.stddev_pop("va").alias("valid_std"))


def _load_classifier(name: str, path: str):
    from pyspark.ml import classification as c

    cls = {"logistic_regression": c.LogisticRegressionModel, "decision_tree": c.DecisionTreeClassificationModel,
           "random_forest": c.RandomForestClassificationModel, "gradient_boosting": c.GBTClassificationModel,
           "linear_svm": c.LinearSVCModel, "naive_bayes": c.NaiveBayesModel,
           "mlp": c.MultilayerPerceptronClassificationModel}[name]
    return cls.load(path)


def saved_classifier(spark: SparkSession, base_dir: str):
    """The best saved high-value classifier and its feature fit, training
    and saving them first when none is stored yet."""
    out_dir = _model_dir(spark, base_dir, "classifiers")
    try:
        best = spark.read.json(f"{out_dir}/_best").first()["model"]
    except Exception:
        train_high_value_classifiers(spark, base_dir, save=True)
        best = spark.read.json(f"{out_dir}/_best").first()["model"]
    fit = FeatureFit.load(spark, f"{out_dir}/_features")
    return _load_classifier(best, f"{out_dir}/{best}"), fit, f"{best}@{out_dir.rsplit('/', 2)[-2]}"


def score_customers(df: DataFrame, model, fit: FeatureFit, version: str) -> DataFrame:
    """Check the feature columns, transform with the saved fit and score."""
    fit.check(df)
    x = _vec(fit.transform(df, keep=("customer_id",)))
    pred = _class1_score(model.transform(x))
    prob = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("score")))
    return pred.select("customer_id", (prob >= 0.5).cast("int").alias("prediction"), prob.alias("probability"),
                       F.lit(version).alias("model_version"))


def batch_score_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    model, fit, version = saved_classifier(spark, base_dir)
    return score_customers(Tables(spark, base_dir)("customer_profiles"), model, fit, version)


def production_ml_run(spark: SparkSession, base_dir: str, promote_at: float = 0.8) -> DataFrame:
    """Gate, features, candidates, choice by accuracy and promotion; the run
    with stage statuses and timings is appended to the run log."""
    from martlake.plans.governance import gate_scores

    stages, t0 = [], time.time()
    gate = gate_scores(Tables(spark, base_dir)("customer_profiles"), "customer_profiles").first()
    stages.append(("ingestion_gate", "passed" if gate["passed"] else "failed", time.time() - t0))
    if not gate["passed"]:
        raise RuntimeError(f"ingestion gate failed with score {gate['score']:.3f}")
    t1 = time.time()
    out_dir = _model_dir(spark, base_dir, "production")
    rows, fit = fit_classifiers(spark, base_dir, out_dir=out_dir)
    fit.save(spark, f"{out_dir}/_features")
    stages.append(("features_and_training", "done", time.time() - t1))
    best = sorted(rows, key=lambda r: (-r[1], r[0]))[0]
    promoted = best[1] >= promote_at
    stages.append(("evaluation", "promoted" if promoted else "not_promoted", 0.0))
    log = spark.createDataFrame([(s, st, float(sec)) for s, st, sec in stages], "stage string, status string, seconds double")
    log.withColumn("run_at", F.current_timestamp()).write.mode("append").parquet(f"{out_dir}/_runs")
    res = spark.createDataFrame([(r[0], r[1]) for r in rows], "model string, valid_accuracy double")
    return res.select("model", "valid_accuracy", (F.col("model") == best[0]).alias("chosen"),
                      ((F.col("model") == best[0]) & F.lit(promoted)).alias("promoted"))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest importances and absolute logistic coefficients of the
    customer features, in descending order per model."""
    m, fit = matrix(spark, base_dir)
    tr = _vec(m.where(F.col("split") == "train").withColumn("label", F.col("label").cast("double")))
    names = fit.feature_names()
    rf = RandomForestClassifier(featuresCol="fv", labelCol="label", numTrees=100, maxDepth=8, seed=SEED).fit(tr)
    lr = LogisticRegression(featuresCol="fv", labelCol="label", maxIter=100).fit(tr)
    rows = [("random_forest", n, float(v)) for n, v in zip(names, rf.featureImportances.toArray())]
    rows += [("logistic_regression", n, abs(float(v))) for n, v in zip(names, lr.coefficients.toArray())]
    res = spark.createDataFrame(rows, "model string, feature string, importance double")
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), "feature")
    return res.withColumn("rank", F.row_number().over(w).cast("int"))


def select_by_model(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Features chosen by forest importance (above the mean importance) and
    by recursive elimination with logistic regression down to ``k``."""
    m, fit = matrix(spark, base_dir)
    tr = m.where(F.col("split") == "train").withColumn("label", F.col("label").cast("double")).cache()
    names = fit.feature_names()
    rf = RandomForestClassifier(featuresCol="fv", labelCol="label", numTrees=100, maxDepth=8, seed=SEED).fit(_vec(tr))
    imp = [float(v) for v in rf.featureImportances.toArray()]
    mean_imp = sum(imp) / len(imp)
    rows = [("importance", n, v, v >= mean_imp) for n, v in zip(names, imp)]
    keep = list(range(len(names)))
    last_coef = {}
    while len(keep) > k:
        sub = tr.withColumn("fv", array_to_vector(F.array(*[F.col("features")[i] for i in keep])))
        lr = LogisticRegression(featuresCol="fv", labelCol="label", maxIter=100).fit(sub)
        coefs = [abs(float(c)) for c in lr.coefficients.toArray()]
        last_coef = dict(zip(keep, coefs))
        drop = min(range(len(keep)), key=lambda i: (coefs[i], names[keep[i]]))
        keep.pop(drop)
    rows += [("recursive_elimination", names[i], last_coef.get(i, 0.0), i in keep) for i in range(len(names))]
    tr.unpersist()
    return spark.createDataFrame(rows, "method string, feature string, importance double, selected boolean")


FEATURES = ["customer_age", "annual_income", "purchase_frequency", "avg_basket_size", "days_since_last_purchase",
            "loyalty_score", "seasonal_factor"]


def anomaly_model(spark: SparkSession, base_dir: str, variance: float = 0.95, contamination: float = 0.1):
    """Scaler, principal components (95% of baseline variance) and the
    baseline score cutoff; returns (scored frame builder, cutoff)."""
    p = Tables(spark, base_dir)("customer_profiles")
    clean = p.select("customer_id", "profile_date", *[finite(F.col(c).cast("double")).alias(c) for c in FEATURES]).dropna()
    base = clean.where(F.col("profile_date") < F.lit(dt.date(2024, 7, 1)))
    mom = base.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES], *[F.stddev_samp(c).alias(f"s_{c}") for c in FEATURES]).first()

    def scaled(df):
        parts = [((F.col(c) - mom[f"m_{c}"]) / (mom[f"s_{c}"] or 1.0)) for c in FEATURES]
        return df.withColumn("fv", array_to_vector(F.array(*parts)))

    full = PCA(k=len(FEATURES), inputCol="fv", outputCol="pc").fit(scaled(base))
    cum, k = 0.0, 0
    for v in full.explainedVariance.toArray():
        cum += v
        k += 1
        if cum >= variance:
            break
    pca = PCA(k=k, inputCol="fv", outputCol="pc").fit(scaled(base))

    def score(df):
        s = pca.transform(scaled(df)).withColumn("pcs", vector_to_array("pc"))
        return s.withColumn("anomaly_score", F.sqrt(F.aggregate("pcs", F.lit(0.0), lambda a, x: a + x * x)))

    cutoff = exact_quantiles(score(base), [], "anomaly_score", [1 - contamination]).first()["q_0"]
    return clean, score, cutoff, pca


def detect_anomalies(spark: SparkSession, base_dir: str, save: bool = True) -> DataFrame:
    clean, score, cutoff, pca = anomaly_model(spark, base_dir)
    if save:
        d = _model_dir(spark, base_dir, "anomaly")
        pca.write().overwrite().save(f"{d}/pca")
        spark.createDataFrame([(float(cutoff),)], "cutoff double").write.mode("overwrite").json(f"{d}/cutoff")
    cur = clean.where(F.col("profile_date") >= F.lit(dt.date(2024, 7, 1)))
    return score(cur).select("customer_id", "anomaly_score", (F.col("anomaly_score") > cutoff).alias("is_anomaly"))


def explain_anomalies(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """Moments of flagged and normal late-2024 profiles per feature and the
    features with the largest standardized mean gap."""
    clean, score, cutoff, _ = anomaly_model(spark, base_dir)
    cur = score(clean.where(F.col("profile_date") >= F.lit(dt.date(2024, 7, 1)))).withColumn(
        "flagged", F.col("anomaly_score") > cutoff)
    items = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("v")) for c in FEATURES])
    long = cur.select("flagged", F.inline(items))
    g = long.groupBy("feature").agg(
        F.avg(F.when(F.col("flagged"), F.col("v"))).alias("mean_anomalous"),
        F.avg(F.when(~F.col("flagged"), F.col("v"))).alias("mean_normal"),
        F.stddev_samp(F.when(F.col("flagged"), F.col("v"))).alias("std_anomalous"),
        F.stddev_samp(F.when(~F.col("flagged"), F.col("v"))).alias("std_normal"),
        F.stddev_samp("v").alias("_sd"))
    g = g.withColumn("gap", F.col("mean_anomalous") - F.col("mean_normal")).withColumn(
        "standardized_gap", F.abs(F.col("gap")) / F.col("_sd"))
    w = Window.orderBy(F.col("standardized_gap").desc_nulls_last(), "feature")
    return g.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("top", F.col("rank") <= top).drop("_sd")


TIERS = ["Low", "Med-Low", "Medium", "Med-High", "High"]


def sales_ml_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sales row: calendar parts, season, unit price and its quintile
    tier, store and product aggregates, and a high-value label."""
    t = Tables(spark, base_dir)
    f = star.sales_fact(t).withColumn(
        "unit_price", F.try_divide(F.col("sales_amount").cast("double"), F.col("sales_quantity").cast("double")))
    edges = exact_quantiles(f, [], "unit_price", [0.2, 0.4, 0.6, 0.8])
    hv = exact_quantiles(f.withColumn("amt", F.col("sales_amount").cast("double")), [], "amt", [0.8]).select(
        F.col("q_0").alias("_hv"))
    store = f.groupBy("store_id").agg(
        F.round(F.avg("sales_amount"), 2).cast("double").alias("store_avg_sales"),
        F.round(F.stddev_samp(F.col("sales_amount").cast("double")), 2).alias("store_std_sales"),
        F.round(F.sum("sales_amount"), 2).cast("double").alias("store_total_sales"))
    prod = f.groupBy("product_id").agg(
        F.round(F.avg("sales_amount"), 2).cast("double").alias("product_avg_sales"),
        F.count(F.lit(1)).alias("product_frequency"),
        F.round(F.sum("sales_amount"), 2).cast("double").alias("product_total_sales"),
        F.round(F.avg("unit_price"), 2).alias("product_avg_price"),
        F.round(F.stddev_samp("unit_price"), 2).alias("product_price_std"))
    j = f.crossJoin(F.broadcast(edges.drop("n"))).crossJoin(F.broadcast(hv)).join(store, "store_id", "left").join(
        prod, "product_id", "left")
    u = F.col("unit_price")
    tier = (F.when(u.isNull(), None).when(u <= F.col("q_0"), TIERS[0]).when(u <= F.col("q_1"), TIERS[1])
            .when(u <= F.col("q_2"), TIERS[2]).when(u <= F.col("q_3"), TIERS[3]).otherwise(TIERS[4]))
    d = F.col("date_key")
    month = F.month(d)
    season = (F.when(month.isin(12, 1, 2), "Winter").when(month.isin(3, 4, 5), "Spring")
              .when(month.isin(6, 7, 8), "Summer").otherwise("Fall"))
    dow = F.weekday(d)
    return j.select(
        "sales_id", "retailer", F.year(d).alias("year"), month.alias("month"), F.quarter(d).alias("quarter"),
        dow.alias("day_of_week"), (dow >= 5).alias("is_weekend"), season.alias("season"), "unit_price",
        tier.alias("price_tier"), "store_avg_sales", "store_std_sales", "store_total_sales", "product_avg_sales",
        "product_frequency", "product_total_sales", "product_avg_price", "product_price_std",
        (F.col("sales_amount").cast("double") > F.col("_hv")).cast("int").alias("high_value_sale"))
