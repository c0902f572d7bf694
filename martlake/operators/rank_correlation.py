"""Kendall's tau-b of all pairs of columns, exact and without forming row pairs.

The values of each column are cut into ranges.  Two rows that differ in the
ranges of both columns are ordered by these alone, so counting rows per pair of
ranges is enough for them.  The others lie in one range of either column; each
range is one group of bounded size, in which a bitwise merge counts the pairs.
A value that many rows share is a range of its own: its rows are tied, need only
be counted, and are spread over several groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.keys import finite

#: Rows that one group may always hold; above a million squared rows, groups grow too.
RANGE_ROWS = 1 << 17


def discordant_pairs(ranks: np.ndarray) -> int:
    """Pairs of positions whose ranks, integers from 0, are in falling order."""
    found = 0
    for bit in reversed(range(int(ranks.max(initial=0)).bit_length())):
        # ranks are grouped by their higher bits and keep their order in each group
        higher, one = ranks >> (bit + 1), (ranks >> bit) & 1
        ones_before = np.cumsum(one) - one
        first = np.searchsorted(higher, higher)
        found += int(((ones_before - ones_before[first]) * (1 - one)).sum())
        ranks = ranks[np.argsort(ranks >> bit, kind="stable")]
    return found


def _pairs(counts: np.ndarray) -> int:
    return int((counts * (counts - 1) // 2).sum())


def _tied(values: np.ndarray) -> int:
    return _pairs(np.unique(values, return_counts=True)[1])


def pair_score(x: np.ndarray, y: np.ndarray) -> int:
    """Row pairs ordered alike by ``x`` and ``y`` minus those ordered oppositely."""
    if len(x) < 2:
        return 0
    order = np.lexsort((y, x))
    x, y = x[order], y[order]
    starts = np.flatnonzero(np.append(True, (x[1:] != x[:-1]) | (y[1:] != y[:-1])))
    tied_in_both = _pairs(np.diff(np.append(starts, len(x))))
    differing = len(x) * (len(x) - 1) // 2 - _tied(x) - _tied(y) + tied_in_both
    return differing - 2 * discordant_pairs(np.unique(y, return_inverse=True)[1])


def grid_score(cells: np.ndarray) -> float:
    """``pair_score`` over rows counted by range, for pairs that differ in both."""
    cells = cells.astype("float64")
    above = np.cumsum(cells, axis=0) - cells
    left = np.cumsum(above, axis=1) - above
    right = above.sum(axis=1, keepdims=True) - left - above
    return float((cells * (left - right)).sum())


def _ranges(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Odd numbers for values equal to a bound, even ones for those between."""
    return np.searchsorted(bounds, values, "left") + np.searchsorted(bounds, values, "right")


def kendall_tau(rows: DataFrame, columns: Sequence[str], range_rows: int = RANGE_ROWS) -> DataFrame:
    """``(column_a, column_b, n, correlation)`` for each pair of ``columns`` in
    alphabetical order, over the ``n`` rows in which both are neither NULL nor NaN.

    The correlation is NULL for fewer than two rows or a constant column.  Rows
    must come in a repeatable order, as they do from files.
    """
    spark, names = rows.sparkSession, sorted(columns)
    values = rows.select(*(finite(F.col(c).cast("double")).alias(c) for c in names))
    total = values.count()
    n_ranges = math.ceil(total / max(range_rows, total ** (2 / 3)))
    cuts = [[] for _ in names]
    if n_ranges > 1:
        shares = [i / n_ranges for i in range(1, n_ranges)]
        cuts = [c or [] for c in values.agg(*(F.percentile_approx(c, shares, 10 * n_ranges) for c in names)).first()]
    # at most total ** (1 / 3) bounds a column
    bounds = [np.unique(np.array(c, "float64")) for c in cuts]
    repeats = [np.unique(np.array(c, "float64"), return_counts=True)[1] for c in cuts]
    sizes = [2 * len(b) + 1 for b in bounds]

    def spread(batches):
        for batch in batches:
            numbers = batch[names].to_numpy("float64", na_value=np.nan)
            for a in range(len(names)):
                held = ~np.isnan(numbers[:, a])
                if not held.any():
                    continue
                ranges = _ranges(numbers[held, a], bounds[a])
                # a bound that is the value at k shares covers about k + 1 groups of rows
                groups = np.ones(sizes[a], "int64")
                groups[1::2] += repeats[a]
                yield pd.DataFrame({"a": a, "range": ranges, "share": batch["_row"].to_numpy()[held] % groups[ranges],
                                    "numbers": list(numbers[held])})

    def count_range(key, group):
        a, place = int(key[0]), int(key[1])
        numbers = np.stack(group["numbers"].to_numpy())
        found = []
        for b in range(len(names)):
            both = numbers[~np.isnan(numbers[:, b])]
            if b == a or not len(both):
                continue
            own, other = both[:, a], both[:, b]
            score, tied, cells = 0, 0, None
            if a < b:
                cells = np.bincount(_ranges(other, bounds[b]), minlength=sizes[b])
            if place % 2 == 0:
                tied = _tied(own)
                # pairs in one range of both columns count once, with the first column
                score = pair_score(own, other if a < b else _ranges(other, bounds[b]))
            found.append((min(a, b), max(a, b), a < b, place, len(both), score, tied, cells))
        return pd.DataFrame(found, columns=["a", "b", "is_first", "range", "n", "score", "tied", "cells"])

    def combine(key, group):
        a, b = (int(k) for k in key)
        grid = np.zeros((sizes[a], sizes[b]), "int64")
        for place, cells in zip(group["range"], group["cells"]):
            if cells is not None:
                grid[place] += cells
        n, score = int(grid.sum()), sum(map(int, group["score"])) + grid_score(grid)
        pairs, untied = n * (n - 1) // 2, []
        for side, counts in ((True, grid.sum(axis=1)), (False, grid.sum(axis=0))):
            within = sum(map(int, group["tied"][group["is_first"] == side]))
            untied.append(pairs - within - sum(c * (c - 1) // 2 for c in counts[1::2].tolist()))
        tau = max(-1.0, min(1.0, score / math.sqrt(untied[0] * untied[1]))) if all(untied) else None
        return pd.DataFrame({"column_a": [names[a]], "column_b": [names[b]], "n": [n], "correlation": [tau]})

    placed = values.withColumn("_row", F.monotonically_increasing_id()).mapInPandas(
        spread, "a int, range int, share long, numbers array<double>")
    counted = placed.groupBy("a", "range", "share").applyInPandas(
        count_range, "a int, b int, is_first boolean, range int, n long, score long, tied long, cells array<long>")
    taus = counted.groupBy("a", "b").applyInPandas(combine, "column_a string, column_b string, n long, correlation double")
    every = spark.createDataFrame(list(combinations(names, 2)), "column_a string, column_b string")
    return every.join(taus, ["column_a", "column_b"], "left").select(
        "column_a", "column_b", F.coalesce("n", F.lit(0)).alias("n"), "correlation")
