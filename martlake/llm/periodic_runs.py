"""Periodic runs: stretches of words that repeat with a period.

Periods are searched by octave, ``P`` to ``2 P - 1`` words.  A run that holds
two periods covers a multiple of ``P`` with a whole period after it, so it is
enough to look at these boundaries.  For each boundary and period, Z-functions
give how far the words repeat forwards and backwards from there.  They are read
off names of all stretches of 1, 2, 4, ... words, for many texts at once.

A text of up to ``TILE_WORDS`` words is one tile and is solved where it lies.
Longer texts are cut into overlapping tiles per octave, which are spread over
the tasks and solved alone; the fragments of each document and period are then
stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_WORDS = 12
#: Words of a tile without its margins; longer periods get longer tiles.
TILE_WORDS = 1 << 14
#: Words that are solved together.
BLOCK_WORDS = 1 << 17
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_FRAGMENT = "doc_id long, text_key long, period long, start long, stop long"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    """Words of ``text`` between ASCII white space, in UTF-8."""
    return (text or "").encode("utf-8", "replace").split()


def _word_names(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def _stretch_names(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """``names[k][i]`` stands for the ``2 ** k`` words from ``i``, up to ``longest``
    words.  Position ``len(words)`` and all behind it hold an end mark."""
    names = [np.append(words, np.uint64(1))]
    while 1 << len(names) <= longest:
        step, last = 1 << (len(names) - 1), names[-1]
        after = np.full(len(last), last[-1])
        after[:max(0, len(last) - step)] = last[step:]
        mixed = (last ^ (last >> np.uint64(29))) * _MIX + after
        names.append((mixed ^ (mixed >> np.uint64(32))) * _MIX)
    return names


def _repeats(names: list[np.ndarray], left: np.ndarray, right: np.ndarray, back: bool) -> np.ndarray:
    """Z-values: how many words from ``left`` on equal those from ``right`` on,
    or, with ``back``, how many before them do."""
    length = np.zeros(len(left), np.int64)
    for k in range(len(names) - 1, -1, -1):
        a, b = (left - length - (1 << k), right - length - (1 << k)) if back else (left + length, right + length)
        inside = a >= 0 if back else b < len(names[k])
        length += (inside & (names[k][np.where(inside, a, 0)] == names[k][np.where(inside, b, 1)])) * (1 << k)
    return length


def octave_runs(names: list[np.ndarray], octave: int, first: int, last: int,
                min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(period, start, stop)`` of the repeats with periods from ``2 ** octave``
    to twice that that cross a boundary within ``[first, last)``.  Of several
    periods with the same stretch, the smallest is kept."""
    size, n = 1 << octave, len(names[0]) - 1
    # one side of the boundary repeats at least this many words, for any period
    side = min(max((p + 1) // 2, (min_words - p + 1) // 2) for p in range(size, min(2 * size, size + min_words)))
    k = min(side.bit_length() - 1, len(names) - 1)
    bounds = np.arange(-(-first // size) * size, min(last, n - size), size)
    if not len(bounds):
        return (np.zeros(0, np.int64),) * 3
    found = []
    for shift in (0, -(1 << k)):
        # row i: the stretch at boundary i against those one period further on
        padded = np.zeros((len(bounds) + 1) * size, np.uint64)
        lowest = int(bounds[0]) + shift
        part = names[k][max(lowest, 0):][:max(0, len(padded) + min(lowest, 0))]
        padded[max(-lowest, 0):][:len(part)] = part
        rows = padded.reshape(-1, size)
        row, offset = np.nonzero(rows[1:] == rows[:-1, :1])
        found.append(row * size + offset)
    pairs = np.unique(np.concatenate(found))
    bound, period = bounds[pairs // size], size + pairs % size
    inside = bound + period <= n
    bound, period = bound[inside], period[inside]
    after, before = (_repeats(names, bound, bound + period, back) for back in (False, True))
    whole = (after + before >= period) & (after + before + period >= min_words)
    start, stop, period = (bound - before)[whole], (bound + period + after)[whole], period[whole]
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    return period[new], start[new], stop[new]


def smallest_periods(period: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """``(start, length, period)`` rows by start and period: one per stretch, with
    its smallest period."""
    order = np.lexsort((period, stop, start))
    rows = np.stack((start, stop - start, period), axis=1)[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    rows = rows[new]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def runs_of_texts(texts: list[np.ndarray], min_words: int = MIN_WORDS) -> list[np.ndarray]:
    """Runs of each of ``texts``, given as word names, solved side by side."""
    marks = np.arange(2, len(texts) + 2, dtype=np.uint64)
    joined = np.concatenate([part for t, m in zip(texts, marks) for part in (t, [m])])
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    longest = max(map(len, texts), default=0)
    names = _stretch_names(joined, longest)
    octaves = range((longest // 2).bit_length())
    found = [octave_runs(names, octave, 0, len(joined), min_words) for octave in octaves]
    if not found:
        return [np.zeros((0, 3), np.int64)] * len(texts)
    rows = smallest_periods(*map(np.concatenate, zip(*found)))
    owner = np.searchsorted(starts, rows[:, 0], "right") - 1
    rows[:, 0] -= starts[owner]
    return np.split(rows, np.searchsorted(owner, np.arange(1, len(texts))))


def without_repeats(words: list[bytes], runs: np.ndarray) -> str:
    """``words`` joined by blanks, less those that repeat an earlier period of a run."""
    if len(runs):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return b" ".join(words).decode()


def _runs_array(runs: list[np.ndarray]) -> pa.Array:
    rows = np.concatenate([np.zeros((0, 3), np.int64), *runs])
    fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(rows[:, i])) for i in range(3)],
                                        ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), fields)


def _result_schema(rows: DataFrame):
    return rows.select("doc_id", F.lit(None).cast(RUNS).alias("runs"), F.lit("").alias("collapsed")).schema


def _solve_whole(rows: DataFrame, min_words: int) -> DataFrame:
    """Runs and collapsed text of ``rows(doc_id, text)``, each text in one piece."""
    def solve(batches):
        for batch in batches:
            texts = batch.column(1)
            first = size = 0
            words: list[list[bytes]] = []
            for i in range(len(texts)):
                words.append(split_words(texts[i].as_py()))
                size += len(words[-1])
                if size >= BLOCK_WORDS or i == len(texts) - 1:
                    runs = runs_of_texts([_word_names(w) for w in words], min_words)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, len(words)), _runs_array(runs),
                         pa.array(map(without_repeats, words, runs), pa.string())], ["doc_id", "runs", "collapsed"])
                    first, size, words = i + 1, 0, []

    return rows.mapInArrow(solve, _result_schema(rows))


def tiles(n_words: int, tile_words: int, min_words: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """``(octave, next octave, low, high, first, last)`` of overlapping tiles.

    A tile holds the words from ``low`` to ``high``.  It finds the runs that cross
    a boundary from ``first`` to ``last``, and reaches far enough beyond to tell
    two whole periods.  Octaves that need only narrow margins share their tiles.
    """
    octaves = (n_words // 2).bit_length()
    narrow = sum(max(4 << o, 2 * min_words) <= tile_words // 8 for o in range(octaves))
    for octave, following in [(0, narrow)] * (narrow > 0) + [(o, o + 1) for o in range(narrow, octaves)]:
        step = 1 << (following - 1)
        margin = max(4 * step, 2 * min_words)
        # multiples of the step, as the boundaries are
        core = -(-max(tile_words, 2 * margin) // step) * step
        for first in range(0, n_words, core):
            last = min(first + core, n_words)
            yield octave, following, max(0, first - margin) // step * step, min(last + margin, n_words), first, last


def _fragments(rows: DataFrame, tile_words: int, min_words: int) -> DataFrame:
    """Stretches of runs found in the tiles of ``rows(doc_id, text_key, text)``."""
    def cut(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                known: dict[bytes, int] = {}
                words = np.array([known.setdefault(w, len(known)) for w in split_words(batch.column(2)[i].as_py())], "<u4")
                for octave, following, low, high, first, last in tiles(len(words), tile_words, min_words):
                    row = octave, following, low, first - low, last - low, words[low:high].tobytes()
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(i, 1), batch.column(1).slice(i, 1), *(pa.array([v]) for v in row)], names)

    def solve(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                octave, following, low, first, last, words = (c[i].as_py() for c in batch.columns[2:])
                words = (np.frombuffer(words, "<u4").astype(np.uint64) + np.uint64(2)) * _MIX
                stretches = _stretch_names(words, len(words))
                found = [octave_runs(stretches, o, first, last, min_words) for o in range(octave, following)]
                period, start, stop = map(np.concatenate, zip(*found))
                owner = pa.array(np.full(len(period), i))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), batch.column(1).take(owner),
                     *map(pa.array, (period, start + low, stop + low))],
                    ["doc_id", "text_key", "period", "start", "stop"])

    names = ["doc_id", "text_key", "octave", "following", "low", "first", "last", "words"]
    cut_tiles = rows.mapInArrow(cut, ", ".join(f"{c} long" for c in names[:-1]) + ", words binary")
    return cut_tiles.repartition("doc_id", "text_key", "octave", "low").mapInArrow(solve, _FRAGMENT)


def _stitched(fragments: DataFrame) -> DataFrame:
    """``(doc_id, text_key, period, start, stop)``: fragments of one document and
    period that share at least a period are one stretch."""
    by_period = Window.partitionBy("doc_id", "text_key", "period").orderBy("start", "stop")
    reached = F.max("stop").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") + F.col("period") > reached, F.lit(True))
    return (fragments.withColumn("opens", opens.cast("int"))
            .withColumn("stretch", F.sum("opens").over(by_period.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "text_key", "period", "stretch").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))


def _solve_in_tiles(rows: DataFrame, tile_words: int, min_words: int) -> DataFrame:
    """As ``_solve_whole``, for texts of many tiles."""
    keyed = rows.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    runs = (_stitched(_fragments(keyed, tile_words, min_words))
            .groupBy("doc_id", "text_key", "start", "stop").agg(F.min("period").alias("period"))
            .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct(
                "start", "period", (F.col("stop") - F.col("start")).alias("length")))).alias("found")))
    both = keyed.alias("t").join(runs.alias("r"), F.col("t.doc_id").eqNullSafe(F.col("r.doc_id"))
                                 & (F.col("t.text_key") == F.col("r.text_key")), "left")
    ready = both.select("t.doc_id", "t.text", F.coalesce(F.transform("found", lambda r: F.struct(
        r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period"))),
        F.array().cast(RUNS)).alias("runs"))

    def collapse(batches):
        for batch in batches:
            found = batch.column(2).to_pylist()
            texts = [without_repeats(split_words(t.as_py()), np.array(
                [(r["start"], r["length"], r["period"]) for r in runs], np.int64).reshape(-1, 3))
                for t, runs in zip(batch.column(1), found)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(texts, pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    return ready.mapInArrow(collapse, _result_schema(rows))


def find_runs(documents: DataFrame, min_words: int = MIN_WORDS, tile_words: int = TILE_WORDS) -> DataFrame:
    """``(doc_id, runs, collapsed)`` per row of ``documents``.

    A run is a stretch of at least ``min_words`` words and two periods that
    repeats with its smallest period and cannot be extended.  ``runs`` lists
    them by start and period; ``collapsed`` is the text with only the first
    period of each run, its words joined by blanks.  Texts without words, NULL
    too, have no runs and an empty ``collapsed``.  Repeated rows each get their
    result; other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # a word and the blank after it take two characters at least
    long = F.coalesce(F.length("text") > 2 * tile_words, F.lit(False))
    return _solve_whole(rows.where(~long), min_words).unionByName(
        _solve_in_tiles(rows.where(long), tile_words, min_words))


def summarize_runs(found: DataFrame) -> DataFrame:
    """One row of figures per row of ``find_runs``: number of runs, the longest
    one (the first of equals) and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = found.withColumn("top", longest)
    start, length, period = -F.col("top.col2"), F.col("top.length"), -F.col("top.col3")
    return top.select("doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"),
                      length.alias("length"), period.alias("period"),
                      F.floor(1000 * length / period).alias("exponent_milli"),
                      F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
                      F.sha2("collapsed", 256).alias("collapsed_sha256"))
