"""Spelling variants: words that differ from a far commoner one by one character.

Close words are found with an index of grams of variable length.  A dictionary
holds longer grams only where the shorter ones occur in many words.  Each word
is decomposed into the longest grams of the dictionary, and the number of grams
that one edit can affect follows from where these were read.  Two close words
share all other grams, so at least one of the rarest ``affected + 1`` grams of
each is common to both; the lists of these grams are merged and verified.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.session import cut_lineage

MIN_LENGTH = 7
MIN_COUNT = 2
#: A form must occur this many times as often as its variant.
FORM_RATIO = 10
SHORTEST_GRAM = 2
#: A gram is extended if more than one in so many words holds it.
LIST_SHARE = 4096
#: Words of one list that are compared with each other in one go.
BLOCK_WORDS = 8192
#: Pairs of such words that are looked at together.
CELLS_AT_ONCE = 1 << 20
#: Characters compared from either end before two words are compared in full.
SEEN = 24
#: Distinct words that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 1 << 19
_RUN = re.compile("[a-zÀ-ÿ]+")


def count_words(documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: runs of Latin letters in all texts, with A to Z lower-cased."""
    def count(batches):
        def flush():
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                             ["word", "n"])

        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                lowered = (text.as_py() or "").encode("utf-8", "replace").lower().decode()
                counts.update(w for w in _RUN.findall(lowered) if len(w) >= min_length)
                if len(counts) >= COUNTED_AT_ONCE:
                    yield from flush()
                    counts.clear()
        yield from flush()

    return (documents.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def gram_counts(words: DataFrame, longest: int) -> dict[str, int]:
    """The gram dictionary: how often each gram occurs in ``words``.

    A gram beyond the shortest length is kept if the gram without its last
    character occurs more often than once in ``LIST_SHARE`` words, so the size
    is bounded by ``LIST_SHARE``, the length of words and the alphabet.
    """
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    grams = F.flatten(F.transform(F.sequence(F.lit(SHORTEST_GRAM), F.lit(longest)), lambda size: F.transform(
        F.sequence(F.lit(1), F.length("marked") - size + 1), lambda at: F.substring("marked", at, size))))
    counted = cut_lineage(words.select(marked.alias("marked")).select(F.explode(grams).alias("gram"))
                          .groupBy("gram").agg(F.count("*").alias("n")))
    frequent = counted.where(F.col("n") > F.lit(words.count() / LIST_SHARE)).select(F.col("gram").alias("shorter"))
    longer = counted.withColumn("shorter", F.expr("left(gram, length(gram) - 1)")).join(frequent, "shorter", "left_semi")
    kept = counted.where(F.length("gram") == SHORTEST_GRAM).unionByName(
        longer.where(F.length("gram") > SHORTEST_GRAM).select("gram", "n")).toArrow()
    return dict(zip(kept["gram"].to_pylist(), kept["n"].to_pylist()))


def decompose(word: str, grams: dict[str, int], longest: int) -> tuple[list[str], int]:
    """Grams of ``word`` and the largest number of them that one edit can affect."""
    marked = f"^{word}$"
    size, ends, reads, kept, reached = len(marked), [], [], [], 0
    for start in range(size - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end < min(size, start + longest) and marked[start:end + 1] in grams:
            end += 1
        ends.append(end)
        # the character that ended the search was read too
        reads.append(min(end + 1, start + longest, size))
        if end > reached:
            kept.append(start)
            reached = end
    change = [0] * (size + 1)
    for start in kept:
        # an edit before the gram matters if a changed gram could now cover it
        low = max(0, ends[start] - 1 - longest)
        change[low] += 1
        change[max(reads[low:start + 1])] -= 1
    affected = most = 0
    for step in change:
        affected += step
        most = max(most, affected)
    return [marked[start:ends[start]] for start in kept], most


def _halves(word: str) -> tuple[int, int]:
    """Hashes of the first and of the last half of ``word``, in the upper bits, and
    of the halves that a word one shorter would have, in the lower."""
    longer, shorter = len(word) // 2, (len(word) - 1) // 2
    head, tail = (crc32(a.encode()) >> 1 << 32 | crc32(b.encode()) >> 1 for a, b in (
        (word[:longer], word[:shorter]), (word[len(word) - longer:], word[len(word) - shorter:])))
    return head, tail


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def _listed(words: DataFrame, grams: dict[str, int], longest: int, block_words: int) -> DataFrame:
    """Words under each of their rarest grams, with what merging the lists needs.

    ``place`` is the list.  A list that may exceed ``block_words`` is cut into
    blocks, and each pair of blocks is a list of its own.
    """
    ranked = {gram: (rank, n) for rank, (n, gram) in enumerate(sorted((n, gram) for gram, n in grams.items()))}
    shared = words.sparkSession.sparkContext.broadcast(ranked)

    def place(batches):
        ranks = shared.value
        for batch in batches:
            out: list[tuple] = []
            for word, n in zip(*(c.to_pylist() for c in batch.columns)):
                found, affected = decompose(word, ranks, longest)
                order = sorted(ranks[g] for g in found)
                mark = 0
                for rank, _ in order:
                    mark |= 1 << (rank * 0x9E3779B1 >> 7) % 64
                rare = dict(order[:affected + 1])
                letters = sum(1 << i for i in {ord(c) % 63 for c in word})
                for rank, count in rare.items():
                    blocks = -(-count // block_words)
                    own = crc32(word.encode()) % blocks
                    for other in range(blocks):
                        low, high = min(own, other), max(own, other)
                        out.append((rank << 32 | low << 16 | high, word, n, own, affected, mark - (mark >> 63 << 64),
                                    letters, *_halves(word), list(rare)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 10, types)], names)

    types = [pa.int64(), pa.string(), *[pa.int64()] * 7, pa.list_(pa.int64())]
    names = ["place", "word", "n", "block", "affected", "mark", "letters", "head", "tail", "rare"]
    return words.select("word", "n").mapInArrow(
        place, "place long, word string, n long, block long, affected long, mark long, letters long, "
               "head long, tail long, rare array<long>")


def _ends(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The last byte of each of the first and, backwards, of the last ``SEEN``
    characters of all words."""
    return tuple(np.array(side, f"<U{SEEN}").view("<u4").reshape(-1, SEEN).astype(np.uint8)
                 for side in ([w[:SEEN] for w in words], [w[:-SEEN - 1:-1] for w in words]))


def _same_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading entries of each row of ``a`` equal those of ``b``."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), SEEN)


def _list_pairs(first: int, last: int, sizes, affected, mark, letters, halves, ends):
    """Pairs within one list that may be one edit apart: no close pair is missing."""
    step = max(1, CELLS_AT_ONCE // (last - first))
    for low in range(first, last, step):
        high = min(low + step, last)
        # one edit leaves the first or the last half of the shorter word alone
        same = np.zeros((high - low, last - first), bool)
        for own, shorter in halves:
            same |= own[low:high, None] == own[first:last]
            same |= own[low:high, None] == shorter[first:last]
        a, b = np.nonzero(same)
        a, b = a + low, b + first
        more = sizes[b] - sizes[a]
        # it changes two letters at most, and only so many grams
        near = ((more == 1) | (more == 0) & (a < b)) & (np.bitwise_count(letters[a] ^ letters[b]) <= 2) & (
            np.bitwise_count(mark[a] & ~mark[b]) <= affected[a]) & (np.bitwise_count(mark[b] & ~mark[a]) <= affected[b])
        a, b = a[near], b[near]
        head, tail = (_same_length(side[a], side[b]) for side in ends)
        near = (head + tail >= sizes[b] - 1) | (head == SEEN) | (tail == SEEN)
        yield a[near], b[near]


def _merge_lists(table: pa.Table) -> pa.RecordBatch:
    """Both directions of each close pair of words in whole lists."""
    place, block, affected, mark, letters, head, tail = (
        table[c].to_numpy() for c in ("place", "block", "affected", "mark", "letters", "head", "tail"))
    words, n = table["word"].to_pylist(), table["n"].to_numpy()
    sizes = np.array([len(w) for w in words])
    # own half, and half as a word one shorter would have it, from either end
    halves = [((side >> 32).astype(np.uint32), side.astype(np.uint32)) for side in (head, tail)]
    edges = np.flatnonzero(np.diff(place, prepend=-1, append=-1)).tolist()
    ends = _ends(words)
    found = [pair for first, last in zip(edges, edges[1:])
             for pair in _list_pairs(first, last, sizes, affected, mark.view(np.uint64), letters, halves, ends)]
    a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*found) if found else ((), ())))
    # the rarest gram that both words are listed under reports the pair, so it comes once
    rare = table["rare"].combine_chunks()
    counts = np.diff(rare.offsets.to_numpy())
    listed = np.full((len(words), max(counts, default=1)), -1)
    listed[np.arange(listed.shape[1]) < counts[:, None]] = rare.values.to_numpy()[rare.offsets[0].as_py():][:counts.sum()]
    common = np.full(len(a), np.iinfo(np.int64).max)
    for i, j in np.ndindex(listed.shape[1], listed.shape[1]):
        left, right = listed[a, i], listed[b, j]
        common = np.where((left == right) & (left >= 0), np.minimum(common, left), common)
    own_block = (place[a] >> 16 & 0xFFFF) == (place[a] & 0xFFFF)
    once = (common == place[a] >> 32) & ((block[a] == block[b]) == own_block)
    pairs = [(i, j) for i, j in zip(a[once].tolist(), b[once].tolist()) if one_edit_apart(words[i], words[j])]
    order = [i for i, _ in pairs] + [j for _, j in pairs], [j for _, j in pairs] + [i for i, _ in pairs]
    word, near = (table["word"].combine_chunks().take(pa.array(side, pa.int64())) for side in order)
    return pa.RecordBatch.from_arrays([word, near, pa.array(n[order[1]] if pairs else [], pa.int64())],
                                      ["word", "near", "near_n"])


def close_words(words: DataFrame, min_length: int = MIN_LENGTH, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(word, near, near_n)``: every ordered pair of ``words(word, n)`` that one edit
    turns into each other, once.  Words must be distinct and have ``min_length``
    characters or more, at least three: the index tells no close pairs of shorter ones."""
    if min_length < 3:
        raise ValueError("words need at least three characters")
    # an edit leaves the first or the last gram alone only if both fit beside it
    longest = max(SHORTEST_GRAM, min(6, (min_length + 1) // 2))
    listed = _listed(words, gram_counts(words, longest), longest, block_words)

    def merge(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            place = held["place"].to_numpy()
            whole = int(np.searchsorted(place, place[-1])) if len(place) else 0
            if whole:
                yield _merge_lists(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None:
            yield _merge_lists(held)

    return (listed.repartition("place").sortWithinPartitions("place")
            .mapInArrow(merge, "word string, near string, near_n long"))


def spelling_variants(documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      ratio: int = FORM_RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` per word that occurs ``min_count`` times.

    ``n_near`` counts the words one edit away.  ``form`` is the commonest of them
    (the first in code-point order of equals) if it occurs at least ``ratio``
    times as often, which must be above 1, and ``root`` the last word that forms
    of forms lead to.  Texts may be NULL, empty or repeated; an empty table gives
    no words, and other columns are ignored.
    """
    if ratio <= 1:
        raise ValueError("a form must be commoner than its variants")
    words = cut_lineage(count_words(documents, min_length, min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = close_words(words, min_length).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.minus_n")
    is_form = form_n >= ratio * F.col("n")
    found = cut_lineage(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(is_form, form_n).alias("form_n")))
    # each pass doubles the number of forms followed
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        roots = cut_lineage(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
