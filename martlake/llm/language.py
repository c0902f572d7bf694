"""Language identification: multinomial naive Bayes over character n-grams.

Every n-gram of one to three characters is hashed into a fixed number of
buckets.  Training counts buckets per language over all labelled texts: each
task adds up its own counts and Spark sums one row per language and bucket.
The matrix of log-probabilities grows with the number of languages only, so it
is broadcast, and texts are scored in numpy blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.text_blocks import BLOCK_CHARS, text_blocks

NGRAMS = (1, 2, 3)
BUCKET_BITS = 15
UNDETERMINED = "und"
_LETTER_LIKE = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    return bool(text) and any(m[0].isalpha() for m in _LETTER_LIKE.finditer(text))


def _buckets(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket of the n-gram that starts at each character, for each n.  The
    last characters of a block start no full n-gram; they are padding."""
    value = np.zeros(len(codes), np.uint32)
    for n in NGRAMS:
        value[:len(codes) - n + 1] = (value[:len(codes) - n + 1] + codes[n - 1:]) * np.uint32(0x9E3779B1) + np.uint32(n)
        yield (value ^ (value >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(32 - BUCKET_BITS)


def _inside(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """True for characters of texts, false for the padding between them."""
    ends = np.append(starts[1:], len(codes)) - len(NGRAMS)
    step = np.zeros(len(codes) + 1, np.int8)
    np.add.at(step, starts, 1)
    np.add.at(step, ends, -1)
    return np.cumsum(step[:-1], dtype=np.int8) > 0


def count_ngrams(labelled: DataFrame) -> DataFrame:
    """``(lang, bucket, n)`` over the columns ``text`` and ``lang``; bucket -1
    counts the texts of a language."""

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = (batch.column(c).to_pylist() for c in ("text", "lang"))
            order = sorted(range(len(texts)), key=langs.__getitem__)
            texts, langs = [texts[i] for i in order], [langs[i] for i in order]
            for first, last, codes, starts in text_blocks(texts, pad=len(NGRAMS)):
                inside = _inside(codes, starts)
                names = langs[first:last]
                cuts = [i for i in range(len(names)) if not i or names[i] != names[i - 1]]
                spans = [(names[i], starts[i], starts[j] if j < len(names) else len(codes), j - i)
                         for i, j in zip(cuts, [*cuts[1:], len(names)])]
                for name, _, _, documents in spans:
                    totals.setdefault(name, np.zeros((1 << BUCKET_BITS) + 1, np.int64))[-1] += documents
                for buckets in _buckets(codes):
                    for name, begin, end, _ in spans:
                        totals[name][:-1] += np.bincount(buckets[begin:end][inside[begin:end]],
                                                         minlength=1 << BUCKET_BITS)
        for name, total in totals.items():
            found = np.flatnonzero(total)
            bucket = np.where(found == 1 << BUCKET_BITS, -1, found).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(bucket),
                                              pa.array(total[found])], ["lang", "bucket", "n"])

    return (labelled.where("lang IS NOT NULL").select("text", "lang")
            .mapInArrow(count, "lang string, bucket int, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


def fit_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, their log-priors and the ``(bucket, language)`` matrix of
    log-probabilities with add-one smoothing."""
    counts = count_ngrams(labelled).toArrow()
    names = sorted(set(counts["lang"].to_pylist()))
    column = np.searchsorted(names, counts["lang"].to_numpy()) if names else np.zeros(0, int)
    bucket, n = counts["bucket"].to_numpy(), counts["n"].to_numpy()
    grams, documents = np.ones((1 << BUCKET_BITS, len(names))), np.ones(len(names))
    whole = bucket < 0
    documents[column[whole]] = n[whole]
    grams[bucket[~whole], column[~whole]] += n[~whole]
    return names, np.log(documents / documents.sum()), np.log(grams / grams.sum(axis=0)).astype(np.float32)


def predict_language(documents: DataFrame, labelled: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, score)`` for every row of ``documents``.

    ``labelled`` has the columns ``text`` and ``lang``; rows without a language
    are ignored.  ``score`` is the posterior probability of the predicted
    language.  A text that is NULL or has no letter is ``und`` with score 0,
    and so is every text when nothing is labelled.  Ties go to the language
    that sorts first.  Repeated rows give repeated results.
    """
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(fit_languages(labelled))
    schema = documents.select(F.col(id_col).alias("id"), F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def predict(batches):
        names, priors, matrix = model.value
        block = max(1 << 14, BLOCK_CHARS * 4 // max(4, len(names)))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            for first, last, codes, starts in text_blocks(texts if names else [], pad=len(NGRAMS), block_chars=block):
                total = np.zeros((len(codes), len(names)), np.float32)
                for buckets in _buckets(codes):
                    total += np.take(matrix, buckets, axis=0)
                total[~_inside(codes, starts)] = 0
                logs = np.add.reduceat(total, starts, axis=0, dtype=np.float64) + priors
                best = logs.argmax(axis=1)
                share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                for i in range(first, last):
                    if has_letter(texts[i]):
                        langs[i], scores[i] = names[best[i - first]], share[i - first]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores)],
                                             ["id", "lang_pred", "score"])

    return (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(predict, schema).withColumnRenamed("id", id_col))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the documents whose id does not
    hash into the held-out fifth; ``held_out`` marks that fifth."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = predict_language(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
