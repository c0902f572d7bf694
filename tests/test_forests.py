"""A grid of forests read from one fit equals forests fitted one by one."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector

from martlake.operators.forests import grid_accuracy, read_forest
from martlake.plans import ml


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 6))
    y = (x[:, 0] * x[:, 1] + x[:, 2] + rng.normal(size=1500) > 0.5).astype(float)
    df = spark.createDataFrame(pd.DataFrame({"features": x.tolist(), "label": y}))
    return df.select(array_to_vector("features").alias("fv"), "label").repartition(3).cache()


def _fit(rows, trees, depth):
    return RandomForestClassifier(featuresCol="fv", labelCol="label", numTrees=trees, maxDepth=depth, seed=1).fit(rows)


def test_cut_forest_scores_like_a_forest_fitted_to_that_depth(rows, scratch, spark):
    _fit(rows, 9, 7).write().save(f"{scratch}/forest")
    found = grid_accuracy(read_forest(spark, f"{scratch}/forest"), rows, (1, 4, 9), (2, 4, 7))
    assert len(found) == 9
    accuracy = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy")
    for depth in (2, 4, 7):
        assert found[9, depth] == pytest.approx(accuracy.evaluate(_fit(rows, 9, depth).transform(rows)), abs=1e-12)


def test_first_trees_vote_alone(rows, scratch, spark):
    model = _fit(rows, 3, 4)
    model.write().save(f"{scratch}/forest")
    found = grid_accuracy(read_forest(spark, f"{scratch}/forest"), rows, (1, 3), (4,))
    accuracy = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy")
    assert found[1, 4] == pytest.approx(accuracy.evaluate(model.trees[0].transform(rows)), abs=1e-12)


def test_grid_search_fits_one_forest_per_fold_and_the_best(spark, sf001, monkeypatch):
    fits, fit = [], RandomForestClassifier.fit

    def counted(self, data, params=None):
        fits.append((self.getNumTrees(), self.getMaxDepth()))
        return fit(self, data, params)

    monkeypatch.setattr(RandomForestClassifier, "fit", counted)
    found = ml.tune_classifier(spark, sf001, trees=(3, 6), depths=(2, 4)).collect()
    assert {(r["num_trees"], r["max_depth"]) for r in found} == {(3, 2), (3, 4), (6, 2), (6, 4)}
    best = [r for r in found if r["best"]]
    assert len(best) == 1 and best[0]["mean_accuracy"] == pytest.approx(max(r["mean_accuracy"] for r in found))
    assert fits == [(6, 4)] * 5 + [(best[0]["num_trees"], best[0]["max_depth"])]


def test_training_rows_of_one_file_reach_every_core(spark, sf001):
    folds = ml._folds(spark, sf001)
    filled = folds.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(filled) >= spark.sparkContext.defaultParallelism and min(filled) > 0
    folds.unpersist()
