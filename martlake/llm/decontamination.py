"""Benchmark decontamination: passages of test items inside documents.

Every task indexes its share of the documents in shards of a bounded number of
words and searches each shard for all windows of the benchmark.  Found windows
are merged into spans, which can be cut out of the texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.fm_index import FmIndex
from martlake.session import cut_lineage

WINDOW_WORDS = 10
#: Words of documents per index, and characters of benchmark text per pass.
SHARD_WORDS = 1 << 20
PASS_CHARS = 1 << 24
#: Slots, a power of two, in which pairs of neighbouring benchmark words are marked.
PAIR_SLOTS = 1 << 24
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: UTF-8 bytes of words with A-Z in lower case; all other bytes become spaces.
_LOWER = bytes(c + 32 if 65 <= c < 91 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_MARKS = "array<struct<first:int,last:int>>"


def words_of(text: str | None) -> list[str]:
    return [w for w in (text or "").encode().translate(_LOWER).decode().split(" ") if w]


@dataclass(frozen=True)
class Phrases:
    """Distinct windows as word numbers, right-aligned, with their items."""

    numbers: dict[str, int]
    windows: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def make_phrases(items: list[tuple[str, str | None]], window_words: int = WINDOW_WORDS) -> Phrases:
    """Windows of the items; an item with fewer words is one window."""
    numbers: dict[str, int] = {}
    owners: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        row = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
        for i in range(max(1, len(row) - window_words + 1) if row else 0):
            owners.setdefault(tuple(row[i:i + window_words]), set()).add(item)
    windows = np.zeros((len(owners), window_words), np.int64)
    for i, window in enumerate(owners):
        windows[i, window_words - len(window):] = window
    return Phrases(numbers, windows, np.array([len(w) for w in owners], np.int64), [sorted(o) for o in owners.values()])


def may_hold_windows(codes: np.ndarray, phrases: Phrases) -> np.ndarray:
    """Which places of ``codes`` lie in a run that has only neighbours of some
    window and is as long as the shortest one.  No window is outside."""
    if not len(phrases.windows) or not len(codes):
        return np.zeros(len(codes), bool)
    a, b = phrases.windows[:, :-1].ravel(), phrases.windows[:, 1:].ravel()
    seen = np.zeros(PAIR_SLOTS, bool)
    seen[_pair_slot(a, b)[a > 0]] = True
    # a pair that shares its slot with another only lengthens the text to search
    joined = seen[_pair_slot(codes[:-1], codes[1:])] & (codes[:-1] > 0) & (codes[1:] > 0)
    first = np.flatnonzero(np.concatenate(([True], ~joined)))
    sizes = np.diff(np.append(first, len(codes)))
    return np.repeat(sizes >= phrases.lengths.min(), sizes) & (codes > 0)


def _pair_slot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * 0x9E3779B1 + b) & (PAIR_SLOTS - 1)


def search_shard(texts: list[list[str]], phrases: Phrases) -> list[tuple[list[tuple[int, int]], set[str]]]:
    """Per text, merged spans of word numbers (end exclusive) and found items.

    Stretches that can hold no window become one separator, as do text ends.
    """
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    ends = np.cumsum(sizes)
    words = chain.from_iterable(chain(t, (None,)) for t in texts)
    codes = np.fromiter(map(phrases.numbers.get, words, repeat(0)), np.int64, int(sizes.sum()))
    inside = may_hold_windows(codes, phrases)
    kept = np.flatnonzero(inside | np.concatenate(([True], inside[:-1]))[:len(codes)])
    codes = np.where(inside, codes, 0)
    found: list[tuple[list[tuple[int, int]], set[str]]] = [([], set()) for _ in texts]
    if not len(phrases.windows) or not len(kept):
        return found
    phrase, place = FmIndex(codes[kept]).search(phrases.windows, phrases.lengths)
    first = kept[place]
    text = np.searchsorted(ends, first, side="right")
    for t, p in np.unique(np.stack((text, phrase), axis=1), axis=0).tolist():
        found[t][1].update(phrases.items[p])
    step = np.zeros(len(codes) + 1, np.int64)
    np.add.at(step, first, 1)
    np.add.at(step, first + phrases.lengths[phrase], -1)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], (np.cumsum(step) > 0).view(np.int8), [0]))))
    for a, b in edges.reshape(-1, 2).tolist():
        t = int(np.searchsorted(ends, a, side="right"))
        start = int(ends[t] - sizes[t])
        found[t][0].append((a - start, b - start))
    return found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def mark_passages(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` with ``marked_words``, ``marked_spans`` and ``marked_items``.

    ``documents`` needs the column ``text``; all others are carried along.
    NULL texts have no words.  A large benchmark is searched in several passes
    of bounded size, each of which adds to the spans of the one before.
    """
    rows = documents.withColumns({"marked_words": F.lit(0).cast("long"), "marked_spans": F.array().cast(_MARKS),
                                  "marked_items": F.array().cast("array<string>")})
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-chars // PASS_CHARS) or 1
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number)
        phrases = make_phrases([tuple(r) for r in part.toLocalIterator()], window_words)
        rows = _search(rows if number == 0 else cut_lineage(rows), phrases)
    return rows


def _search(rows: DataFrame, phrases: Phrases) -> DataFrame:
    shared, names = rows.sparkSession.sparkContext.broadcast(phrases), rows.columns
    text, spans, items, n_words = (names.index(c) for c in ("text", "marked_spans", "marked_items", "marked_words"))

    def finish(batches, texts):
        found, first = search_shard(texts, shared.value), 0
        for batch in batches:
            here = found[first:first + batch.num_rows]
            columns = list(batch.columns)
            before = zip(columns[spans].to_pylist(), columns[items].to_pylist(), here)
            joined = [([*((s["first"], s["last"]) for s in old), *new[0]], {*known, *new[1]}) for old, known, new in before]
            columns[n_words] = pa.array([len(t) for t in texts[first:first + batch.num_rows]], pa.int64())
            columns[spans] = pa.array([[{"first": a, "last": b} for a, b in _merged(s)] for s, _ in joined],
                                      columns[spans].type)
            columns[items] = pa.array([sorted(i) for _, i in joined], columns[items].type)
            first += batch.num_rows
            yield pa.RecordBatch.from_arrays(columns, names)

    def search(batches):
        held, texts, size = [], [], 0
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                held.append(batch)
                texts += [words_of(t.as_py()) for t in batch.column(text)]
                size += sum(map(len, texts[-batch.num_rows:]))
                if size >= SHARD_WORDS:
                    yield from finish(held, texts)
                    held, texts, size = [], [], 0
        if held:
            yield from finish(held, texts)

    return rows.mapInArrow(search, rows.schema)


def cut_passages(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` without the marked passages; ``n_chars`` follows the text.
    Documents of which no word is left are dropped."""
    marked = mark_passages(documents, benchmark, window_words)
    place, spans = marked.columns.index("text"), marked.columns.index("marked_spans")

    def cut(batches):
        for batch in batches:
            texts = [_without(t, s) if s else t for t, s in zip(batch.column(place).to_pylist(),
                                                                batch.column(spans).to_pylist())]
            columns = list(batch.columns)
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    hit = F.aggregate("marked_spans", F.lit(0), lambda n, s: n + s["last"] - s["first"])
    left = (marked.where((F.size("marked_spans") == 0) | (hit < F.col("marked_words"))).mapInArrow(cut, marked.schema)
            .drop("marked_words", "marked_spans", "marked_items"))
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in left.columns else left


def _without(text: str, spans: list[dict]) -> str:
    places = [m.span() for m in _WORD.finditer(text)]
    out, last = [], 0
    for span in spans:
        out.append(text[last:places[span["first"]][0]])
        last = places[span["last"] - 1][1]
    return "".join([*out, text[last:]])


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document stems from benchmark items, and from which."""
    documents, benchmark = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    n_hit = F.aggregate("marked_spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return mark_passages(documents.select("doc_id", "text"), benchmark).select(
        "doc_id", F.col("marked_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size("marked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("marked_items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
