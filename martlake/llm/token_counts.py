"""Token counts of texts under a unigram model of a given vocabulary.

The best segmentation of a word is found by dynamic programming over its
characters.  Distinct words are walked in sorted order, which is a walk through
their trie: scores of a shared prefix are computed once.
"""

from __future__ import annotations

import os
from math import log

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_START = "▁"
#: Counted words that a task remembers before it starts afresh.
REMEMBERED = 1 << 20


def read_pieces(path: str) -> dict[str, float]:
    """Pieces of a vocabulary file with log-probabilities by Zipf's law of their
    rank, as the file orders pieces but holds no frequencies."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return {piece: -log(rank * total) for rank, piece in enumerate(pieces, 1)}


def count_tokens(words: set[str], pieces: dict[str, float]) -> dict[str, int]:
    """Tokens of the likeliest segmentation of each word; a character without a
    piece counts one token per UTF-8 byte.  Ties go to the longest last piece."""
    longest = max(map(len, pieces), default=1)
    unknown = min(pieces.values(), default=0.0) - 10
    counts, before, scores = {}, "", [(0.0, 0)]
    for word in sorted(words):
        shared = len(os.path.commonprefix((before, word)))
        del scores[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "replace"))
            best = scores[end - 1][0] + size * unknown, scores[end - 1][1] + size
            for start in range(end - 1, max(-1, end - longest - 1), -1):
                piece = pieces.get(word[start:end])
                if piece is not None and scores[start][0] + piece >= best[0]:
                    best = scores[start][0] + piece, scores[start][1] + 1
            scores.append(best)
        counts[word], before = scores[-1][1], word
    return counts


def with_token_counts(documents: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` per row; NULL and empty texts have none."""
    rows = documents.select("doc_id", "text")
    shared = rows.sparkSession.sparkContext.broadcast(pieces)
    schema = rows.select("doc_id", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_tokens")).schema

    def count(batches):
        known: dict[str, int] = {}
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                texts = [[WORD_START + w for w in (t.as_py() or "").split()] for t in batch.column(1)]
                if len(known) > REMEMBERED:
                    known = {}
                known |= count_tokens({w for t in texts for w in t if w not in known}, shared.value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(map(len, texts), pa.int64()),
                     pa.array([sum(map(known.__getitem__, t)) for t in texts], pa.int64())],
                    ["doc_id", "n_words", "n_tokens"])

    return rows.mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document; ``vocabulary`` defaults to the piece file
    in the folder that ``TOKENIZER_DIR`` names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_token_counts(spark.read.parquet(f"{base_dir}/documents.parquet"), read_pieces(path))
