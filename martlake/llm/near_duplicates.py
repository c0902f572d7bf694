"""Near-duplicate texts: SimHash fingerprints that differ in a few bits.

Fingerprints are linked by a generalised pigeonhole search.  Correlated bits
are grouped into partitions, and each partition gets its own threshold: two
fingerprints within ``max_bits`` of each other are within the threshold of at
least one partition.  The thresholds that promise the fewest keys and
candidates are found by dynamic programming over estimates from all
fingerprints; candidates that share a key are verified on all 64 bits.
"""

from __future__ import annotations

from itertools import combinations
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.components import connected_components
from martlake.llm.joins import join_small
from martlake.session import cut_lineage

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3
#: Rows of one key that are compared with each other in one go.
BLOCK_ROWS = 2048
#: Comparisons that cost as much as writing one more key.
KEY_COST = 200
_HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint over word shingles, with ASCII letters lower-cased.

    A text with fewer words is one shingle; one without words gives zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    spans = list(zip(starts[:n].tolist(), ends[-n:].tolist()))
    ones = np.zeros(BITS, np.int64)
    for first in range(0, n, _HASHES_AT_ONCE):
        part = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans[first:first + _HASHES_AT_ONCE]]
        ones += np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, text_key, fp)`` per row; ``fp`` is the fingerprint as a signed long."""
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    schema = rows.select("doc_id", "text_key", F.lit(0).cast("long").alias("fp")).schema

    def score(batches):
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))],
                                             ["doc_id", "text_key", "fp"])

    return rows.mapInArrow(score, schema)


def bit_products(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and the mean products of their bits, coded -1 and 1."""
    def multiply(batches):
        total, n = np.zeros((BITS + 1, BITS + 1)), 0
        for batch in batches:
            raw = batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8)
            signs = np.ones((len(raw), BITS + 1), np.float32)
            signs[:, :BITS] = np.unpackbits(raw, axis=1, bitorder="little") * 2.0 - 1
            total += signs.T @ signs
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["i", "v"])

    sums = (distinct.select("fp").mapInArrow(multiply, "i long, v double").groupBy("i").agg(F.sum("v").alias("v"))
            .orderBy("i").toArrow()["v"].to_numpy())
    n = int(sums[-1]) if len(sums) else 0
    return n, sums.reshape(BITS + 1, BITS + 1) / max(n, 1) if n else np.eye(BITS + 1)


def _share_within(products: np.ndarray, bits: list[int], threshold: int) -> float:
    """Estimated share of pairs that differ in at most ``threshold`` of ``bits``:
    a binomial with the mean and variance that the bit products imply."""
    means = products[bits, BITS] ** 2
    mean = (1 - means).sum() / 2
    variance = ((products[np.ix_(bits, bits)] ** 2) - np.outer(means, means)).sum() / 4
    p = min(max(1 - variance / max(mean, 1e-9), 0.02), 0.98)
    n = max(mean / p, threshold + 1e-6)
    return min(1.0, sum(exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(p) + (n - k) * log(1 - p))
                        for k in range(threshold + 1)))


def _grouped_bits(products: np.ndarray, parts: int) -> list[list[int]]:
    """Equal partitions; each takes the bits most correlated with those it has."""
    linked = np.abs(products[:BITS, :BITS] - np.outer(products[:BITS, BITS], products[:BITS, BITS]))
    free, groups = set(range(BITS)), []
    for part in range(parts):
        group = [min(free)]
        free.discard(group[0])
        while len(group) < BITS * (part + 1) // parts - BITS * part // parts:
            best = max(free, key=lambda b: (linked[b, group].sum(), -b))
            group.append(best)
            free.discard(best)
        groups.append(sorted(group))
    return groups


def plan_search(n: int, products: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[list[int], int]]:
    """Partitions with their thresholds, cheapest first choice over the number
    of partitions.  Thresholds add up to ``max_bits - partitions + 1``; a
    partition with threshold -1 is not searched."""
    plans = []
    for parts in range(1, max_bits + 2):
        groups = _grouped_bits(products, parts)
        best = {0: (0.0, [])}
        for bits in groups:
            following: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, chosen) in best.items():
                for t in range(-1, min(2, max_bits) + 1):
                    keys = sum(_choose(len(bits), k) for k in range(t + 1))
                    more = cost + keys * KEY_COST + (n * keys * _share_within(products, bits, 0) if t >= 0 else 0)
                    if used + t not in following or more < following[used + t][0]:
                        following[used + t] = (more, [*chosen, t])
            best = following
        if max_bits - parts + 1 in best:
            cost, chosen = best[max_bits - parts + 1]
            plans.append((cost, [(bits, t) for bits, t in zip(groups, chosen) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _choose(n: int, k: int) -> float:
    return exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1))


def _search_keys(distinct: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """``(key, fp)``: per partition, a fingerprint's own bits and all variants
    within the partition's threshold."""
    keys = []
    for part, (bits, threshold) in enumerate(plan):
        mask = sum(1 << b for b in bits)
        flips = [sum(1 << b for b in some) for k in range(threshold + 1) for some in combinations(bits, k)]
        signed = [int(np.uint64(x).astype(np.int64)) for x in (mask, *flips)]
        own = F.col("fp").bitwiseAND(F.lit(signed[0]))
        variants = F.array(*(F.xxhash64(F.lit(part), own.bitwiseXOR(F.lit(f))) for f in signed[1:]))
        keys.append(variants)
    return distinct.select(F.explode(F.concat(*keys)).alias("key"), "fp")


def _forest(fp: np.ndarray, group: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links within groups of equal ``group``, thinned to one link
    from each fingerprint to the first one it is connected with."""
    left, right, live, shift = [], [], np.arange(len(fp)), 1
    while True:
        live = live[live + shift < len(fp)]
        live = live[group[live] == group[live + shift]]
        if not len(live):
            break
        near = live[np.bitwise_count(fp[live] ^ fp[live + shift]) <= max_bits]
        left.append(near)
        right.append(near + shift)
        shift += 1
    label = np.arange(len(fp))
    if left:
        a, b = np.concatenate(left), np.concatenate(right)
        while len(a):
            low = np.minimum(label[a], label[b])
            np.minimum.at(label, label[a], low)
            np.minimum.at(label, label[b], low)
            while not np.array_equal(label, label[label]):
                label = label[label]
            apart = label[a] != label[b]
            a, b = a[apart], b[apart]
    moved = np.flatnonzero(label != np.arange(len(fp)))
    return fp[moved], fp[label[moved]]


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits``.

    Keys with many fingerprints are cut into blocks, and every pair of blocks is
    a group of its own, so that no task holds more than two blocks of a key.
    """
    keys = _search_keys(distinct, plan_search(*bit_products(distinct), max_bits))
    large = cut_lineage(keys.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")).where("blocks > 1"))
    block = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: F.xxhash64("key", F.least(block, other), F.greatest(block, other)))
    grouped = (join_small(keys, large, ["key"])
               .select("fp", F.explode(F.when(F.col("blocks") > 1, pairs).otherwise(F.array("key"))).alias("group")))

    def verify(batches):
        fp, group = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            fp = np.concatenate((fp, batch.column(0).to_numpy().view(np.uint64)))
            group = np.concatenate((group, batch.column(1).to_numpy()))
            whole = np.searchsorted(group, group[-1]) if len(group) else 0
            yield links(fp[:whole], group[:whole])
            fp, group = fp[whole:], group[whole:]
        yield links(fp, group)

    def links(fp, group):
        a, b = _forest(fp, group, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (grouped.repartition("group").sortWithinPartitions("group")
            .mapInArrow(verify, "a long, b long").distinct())


def group_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, text_key, fp, root, component_id)`` per row of ``documents``.

    Rows with the same ``root`` are connected by fingerprints that differ in at
    most ``max_bits``; ``component_id`` is their smallest ``doc_id`` (NULL if
    none has one).  Copies collapse to one fingerprint before the search.
    Texts without words, NULL too, share the fingerprint zero.
    """
    rows = cut_lineage(fingerprints(documents, shingle_words))
    distinct = cut_lineage(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    nodes = cut_lineage(connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fp"))
    linked = distinct.join(nodes, "fp")
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("lowest"))
    linked = cut_lineage(join_small(linked, cut_lineage(lowest), ["root"], "inner").select("fp", "root", "lowest"))
    groups = cut_lineage(join_small(distinct, linked, ["fp"]).select(
        "fp", F.coalesce("root", "fp").alias("root"), F.coalesce("lowest", "first_id").alias("component_id")))
    return join_small(rows, groups, ["fp"], "inner").select("doc_id", "text_key", "fp", "root", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with one row of each group: that with the smallest id."""
    found = group_near_duplicates(documents, shingle_words, max_bits)
    no_id = F.lit(-(1 << 63)).cast("long")
    keepers = cut_lineage(found.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", no_id).alias("_id"),
                       F.col("text_key").alias("_text_key"))).alias("k")).select("k._id", "k._text_key"))
    rows = documents.select(F.struct("*").alias("_row"), F.coalesce("doc_id", no_id).alias("_id"),
                            F.xxhash64("text").alias("_text_key"))
    return (rows.join(keepers, ["_id", "_text_key"], "left_semi").dropDuplicates(["_id", "_text_key"])
            .select("_row.*"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = group_near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
