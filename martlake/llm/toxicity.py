"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Non-negative positive-unlabelled learning: a linear model over words and word
beginnings is fitted to texts known to be toxic against texts of unknown kind.
With the share of toxic texts (the class prior) the risk on the unlabelled
texts is corrected for the toxic ones among them, and a correction that would
turn the risk of the clean class negative, the sign of overfitting, is undone.

The fit uses a bounded sample; Spark draws it, counts its features and picks
the telling ones, so only short lists of feature numbers reach the driver.
Scoring covers every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.text_blocks import WordHashes, text_blocks
from martlake.session import cut_lineage

FEATURE_BITS = 20
HASHED = 1 << FEATURE_BITS
FEATURES = 2 * HASHED
#: Share of a text's words from which on a feature counts as dense.
DENSE = 0.005
#: Lengths of the word beginnings that count as features beside whole words.
PREFIXES = (4, 5, 6, 7)


@dataclass(frozen=True)
class Settings:
    """Bounds of the sample that the model is fitted on, and how it is fitted."""

    max_positive: int = 10_000
    max_unlabelled: int = 20_000
    max_features: int = 4_096
    min_deviation: float = 4.5
    steps: int = 400
    learning_rate: float = 0.05
    penalty: float = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` has one entry per hashed feature, nearly all zero."""

    weights: np.ndarray
    bias: float


def text_features(texts: list[str | None]):
    """``(whole words?, text numbers, features)``, once for whole words and for
    each length of beginning in each block of texts."""
    for first, _, codes, starts in text_blocks(texts):
        words = WordHashes(codes)
        owner = np.searchsorted(starts, words.starts, side="right") - 1 + first
        for length in (None, *PREFIXES):
            which, hashes = words.upto(length)
            yield length is None, owner[which], (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _distinct(texts: list[str | None], chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text number and feature; ``chosen`` limits features.

    A feature that makes up at least ``DENSE`` of the words also sets its twin
    in the upper half of the feature space, so a beginning that many words
    share by chance weighs less than one that keeps coming back.
    """
    keys, n_words = [np.zeros(0, np.int64)], np.zeros(len(texts))
    for whole, owner, feature in text_features(texts):
        if whole:
            n_words += np.bincount(owner, minlength=len(texts))
        if chosen is not None:
            hit = chosen[feature] | chosen[feature + HASHED]
            owner, feature = owner[hit], feature[hit]
        keys.append(owner << FEATURE_BITS | feature)
    pairs, times = np.unique(np.concatenate(keys), return_counts=True)
    owner, feature = pairs >> FEATURE_BITS, pairs & HASHED - 1
    dense = times >= DENSE * n_words[owner]
    both = np.sort(np.concatenate((owner * FEATURES + feature, (owner * FEATURES + feature + HASHED)[dense])))
    owner, feature = both // FEATURES, both % FEATURES
    return (owner, feature) if chosen is None else (owner[chosen[feature]], feature[chosen[feature]])


def _thinned(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of their values; all if there are fewer."""
    share = most / max(most, rows.count())
    return rows.where(F.pmod(F.xxhash64(*rows.columns, F.lit(7)), F.lit(1 << 30)) <= share * (1 << 30))


def _telling_features(sample: DataFrame, settings: Settings) -> np.ndarray:
    """The features more frequent in toxic than in unlabelled texts by at least
    ``min_deviation`` deviations of their log-odds; the most telling first."""

    def count(batches):
        seen = np.zeros((2, FEATURES), np.int32)
        for batch in batches:
            positive = batch.column(1).to_numpy(zero_copy_only=False).astype(int)
            owner, feature = _distinct(batch.column(0).to_pylist())
            np.add.at(seen, (positive[owner], feature), 1)
        found = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[1][found].astype(np.int64)),
                                          pa.array(seen[0][found].astype(np.int64))], ["feature", "p", "u"])

    size = sample.agg(F.coalesce(F.sum(F.col("positive").cast("int")), F.lit(0)), F.count("*")).first()
    odds = F.log((F.col("p") + 0.5) / (size[0] + 1.0)) - F.log((F.col("u") + 0.5) / (size[1] - size[0] + 1.0))
    spread = F.sqrt(1 / (F.col("p") + 0.5) + 1 / (F.col("u") + 0.5))
    best = (sample.mapInArrow(count, "feature bigint, p bigint, u bigint").groupBy("feature")
            .agg(F.sum("p").alias("p"), F.sum("u").alias("u"))
            .withColumn("deviation", odds / spread).where(F.col("deviation") >= settings.min_deviation)
            .orderBy(F.desc("deviation"), "feature").limit(settings.max_features).select("feature").toArrow())
    return np.sort(best["feature"].to_numpy())


def fit_toxicity(toxic: DataFrame, unlabelled: DataFrame, class_prior: float,
                 settings: Settings = Settings()) -> ToxicityModel:
    """Fit on the column ``text`` of confirmed ``toxic`` and ``unlabelled`` rows.

    Samples are drawn by a hash of all columns, so a column that tells copies of
    a text apart keeps a frequent text from being drawn as a whole.  Without any
    toxic row, the model gives every text the class prior.
    """
    prior = min(max(class_prior, 1e-4), 1 - 1e-4)
    sample = cut_lineage(
        _thinned(toxic, settings.max_positive).select("text", F.lit(True).alias("positive"))
        .unionAll(_thinned(unlabelled, settings.max_unlabelled).select("text", F.lit(False).alias("positive"))))
    features = _telling_features(sample, settings)
    chosen = np.zeros(FEATURES, bool)
    chosen[features] = True

    def sparse(batches):
        for batch in batches:
            owner, feature = _distinct(batch.column(0).to_pylist(), chosen)
            places = np.searchsorted(features, feature).astype(np.int32)
            cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.ListArray.from_arrays(pa.array(cuts), pa.array(places))], ["positive", "places"])

    rows = sample.mapInArrow(sparse, "positive boolean, places array<int>").toArrow()
    weights = np.zeros(FEATURES, np.float32)
    positive = rows["positive"].to_numpy().astype(bool)
    if not positive.any():
        return ToxicityModel(weights, float(np.log(prior / (1 - prior))))
    places = rows["places"].combine_chunks()
    sizes = places.value_lengths().to_numpy(zero_copy_only=False)
    fitted, bias = _minimise_risk(np.repeat(np.arange(len(positive)), sizes), places.flatten().to_numpy(),
                                  positive, len(features), prior, settings)
    weights[features] = fitted
    return ToxicityModel(weights, bias)


def _minimise_risk(row: np.ndarray, place: np.ndarray, positive: np.ndarray, size: int, prior: float,
                   settings: Settings) -> tuple[np.ndarray, float]:
    """Full-batch Adam on the non-negative risk with the logistic loss."""
    n_p, n_u = positive.sum(), max(1, (~positive).sum())
    w, m, v = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, settings.steps + 1):
        margin = w[-1] + np.bincount(row, w[place], minlength=len(positive))
        score = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_clean = np.logaddexp(0, np.clip(margin, -30, 30))
        clean_risk = as_clean[~positive].sum() / n_u - prior * as_clean[positive].sum() / n_p
        slope = np.where(positive, -prior * score / n_p, score / n_u)
        if clean_risk >= 0:
            slope += np.where(positive, prior * (score - 1) / n_p, 0)
        else:
            slope = -slope
        gradient = np.append(np.bincount(place, slope[row], minlength=size) + settings.penalty * w[:-1], slope.sum())
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient ** 2
        w -= settings.learning_rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` for every row of ``documents``, from the whole text.

    ``score`` is the estimated probability that the text is toxic.  NULL and
    empty texts get the score of a text without any telling word.  Repeated
    rows give repeated results; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = documents.select(F.col(id_col).alias("id"), F.lit(0.0).alias("score")).schema

    def score(batches):
        weights, bias = shared.value.weights, shared.value.bias
        chosen = weights != 0
        for batch in batches:
            owner, feature = _distinct(batch.column(1).to_pylist(), chosen)
            margin = bias + np.bincount(owner, weights[feature], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))],
                                             ["id", "score"])

    return (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(score, schema).withColumnRenamed("id", id_col))


def document_toxicity(spark: SparkSession, base_dir: str, settings: Settings = Settings()) -> DataFrame:
    """Toxicity of every document: ``score`` and ``predicted`` at 0.3.

    Confirmed toxic texts and the class prior come from the labels outside the
    held-out quarter, which ``held_out`` marks.
    """
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")

    def held_out(column="doc_id"):
        return F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2

    known = labels.where(~held_out() & F.col("toxic").isNotNull())
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    open_rows = documents.where(~held_out()).select("doc_id", "text")
    # ids are drawn before their texts are looked up: a short list joins without moving any text
    ids = _thinned(known.where("toxic = 1").select("doc_id").distinct(), settings.max_positive)
    toxic = open_rows.join(F.broadcast(ids), "doc_id", "left_semi")
    found = score_toxicity(documents, fit_toxicity(toxic, open_rows, prior, settings))
    return found.select("doc_id", held_out().alias("held_out"), "score",
                        (F.col("score") >= 0.3).cast("int").alias("predicted"))
