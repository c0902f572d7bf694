"""Accuracy of the smaller forests inside a fitted random forest.

The trees of a forest are drawn independently and grown level by level, so
its first n trees, cut at depth d, are a forest of n trees of depth d.  One
fit of the largest forest thus serves a whole grid of sizes and depths.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Forest:
    """The nodes of all trees as arrays; a leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    prediction: np.ndarray
    shares: np.ndarray

    def down(self, x: np.ndarray, at: np.ndarray) -> np.ndarray:
        """One step from the nodes ``at`` (rows x trees) towards the leaves."""
        goes_left = np.take_along_axis(x, self.feature[at], axis=1) <= self.threshold[at]
        return np.where(goes_left, self.left[at], self.right[at])

    def leaves(self, depth: int) -> np.ndarray:
        """For every node down to ``depth``, the leaf it belongs to when trees
        are cut there and leaves below one node that predict the same class
        become one leaf, as in a fitted tree."""
        levels = [self.roots]
        for _ in range(depth):
            inner = levels[-1][self.left[levels[-1]] != levels[-1]]
            levels.append(np.concatenate([self.left[inner], self.right[inner]]))
        predicts, leaf = self.prediction.copy(), np.arange(len(self.left))
        for nodes in reversed(levels[:-1]):
            a, b = predicts[self.left[nodes]], predicts[self.right[nodes]]
            # -1: the leaves below predict different classes
            predicts[nodes] = np.where(a == b, a, -1)
        for nodes in levels[:-1]:
            inner = nodes[(self.left[nodes] != nodes) & (predicts[nodes] >= 0)]
            leaf[self.left[inner]] = leaf[self.right[inner]] = leaf[inner]
        return leaf


def read_forest(spark: SparkSession, path: str) -> Forest:
    """The trees of a random forest classifier saved at ``path``."""
    n = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats", "nodeData.leftChild",
        "nodeData.rightChild", "nodeData.split.featureIndex",
        F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold")).toPandas()
    n = n.sort_values(["treeID", "id"], ignore_index=True)
    own = np.arange(len(n))
    first = own - n["id"].to_numpy()
    is_leaf = n["leftChild"].to_numpy() < 0
    counts = np.array(n["impurityStats"].tolist(), dtype=float)
    return Forest(roots=np.unique(first), feature=np.where(is_leaf, 0, n["featureIndex"]),
                  threshold=np.where(is_leaf, 0.0, n["threshold"]).astype(float),
                  left=np.where(is_leaf, own, first + n["leftChild"]),
                  right=np.where(is_leaf, own, first + n["rightChild"]),
                  prediction=n["prediction"].to_numpy().astype(int), shares=counts / counts.sum(axis=1, keepdims=True))


def grid_accuracy(forest: Forest, valid: DataFrame, trees: Sequence[int], depths: Sequence[int],
                  features: str = "fv", label: str = "label") -> dict[tuple[int, int], float]:
    """Accuracy on ``valid`` of the first ``n`` trees cut at depth ``d``, for
    every ``(n, d)`` of the grid."""
    grid = [(n, d) for d in sorted(depths) for n in trees]
    sent = valid.sparkSession.sparkContext.broadcast((forest, {d: forest.leaves(d) for d in depths}))

    def hits(batches):
        f, leaves = sent.value
        for batch in batches:
            # few rows at a time: each takes a place in every tree
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                x, y = np.array(part["x"].tolist(), dtype=float), part["y"].to_numpy()
                at, found = np.broadcast_to(f.roots, (len(x), len(f.roots))), []
                for depth in range(max(leaves) + 1):
                    if depth in leaves:
                        votes = np.cumsum(f.shares[leaves[depth][at]], axis=1)
                        found += [int((votes[:, n - 1].argmax(axis=1) == y).sum()) for n in trees]
                    at = f.down(x, at)
                yield pd.DataFrame({"setting": range(len(grid)), "hits": found, "n": len(x)})

    rows = valid.select(vector_to_array(features).alias("x"), F.col(label).alias("y")).mapInPandas(
        hits, "setting int, hits long, n long").groupBy("setting").agg(F.sum("hits").alias("hits"), F.sum("n").alias("n"))
    return {grid[r["setting"]]: r["hits"] / r["n"] for r in rows.collect()}
