"""Token ids of texts in Parquet files that can be read in part.

Each file holds one row per document, in order of ``doc_id``: its number of
tokens, where they start in the file and the ids as a list.  Token ids repeat,
so they are dictionary-encoded, or delta-encoded on request; the sorted columns
always take deltas.  Row groups and pages have a set size and pages an index,
so a reader can fetch token counts without ids, or the ids of a few documents.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.joins import join_small
from martlake.session import work_path

#: Bytes of text that are encoded at once; a longer text is encoded alone.
BYTES_AT_ONCE = 1 << 22
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
#: Characters of distinct words beyond which a worker forgets the words not in use.
REMEMBERED_CHARS = 1 << 22
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
SPACE, LETTER, DIGIT, MARK, SOLID = range(1, 6)


def _byte_kinds() -> np.ndarray:
    """Kind of the character that each UTF-8 byte begins; 0 where the byte does not tell."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(b" \t\n\v\f\r")] = SPACE
    kinds[0x21:0x7F] = MARK
    kinds[ord("0"):ord("9") + 1] = DIGIT
    kinds[ord("A"):ord("Z") + 1] = kinds[ord("a"):ord("z") + 1] = LETTER
    kinds[0xC3:0xC6] = LETTER  # U+00C0 to U+017F, but for two signs
    kinds[0xC6:0xF5] = SOLID
    kinds[0xE1:0xE4] = 0  # some of these are spaces
    return kinds


_KINDS = _byte_kinds()


def word_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where in the UTF-8 bytes ``data`` a byte-level tokenizer always cuts.

    It cuts between letters, digits and marks, but an apostrophe may take letters
    along; one space goes with the word after it, and the last line feed before a
    word stands alone.  Each of ``text_starts``, below the size of ``data``, is one.
    """
    kind = _KINDS[data]
    second = np.flatnonzero((data[:-1] >= 0xC3) & (data[:-1] < 0xC6)) + 1
    kind[second] = LETTER
    signs = second[(data[second - 1] == 0xC3) & ((data[second] == 0x97) | (data[second] == 0xB7))]
    kind[signs] = kind[signs - 1] = SOLID
    before = np.append(np.uint8(0), kind[:-1])
    after = np.append(kind[1:], np.uint8(0))
    before[text_starts] = 0
    after[text_starts[1:] - 1] = 0
    line_feed, word_next = data == ord("\n"), after > SPACE
    last_space = ((data == ord(" ")) | line_feed) & word_next
    plain = (kind >= LETTER) & (kind <= MARK) & (before >= LETTER) & (before <= MARK) & (kind != before)
    plain[1:] &= (data[:-1] != ord("'")) | (kind[1:] != LETTER)
    cut = last_space | plain | ((kind == SPACE) & (before > SPACE))
    cut[1:] |= (line_feed & word_next)[:-1]
    cut[text_starts] = True
    return np.flatnonzero(cut)


class Encoder:
    """Token ids of texts.

    With a byte-level tokenizer, each distinct word is encoded once and its ids
    are reused.  Texts in which a special token is spelled out, and all texts of
    other tokenizers, are encoded as a whole.
    """

    def __init__(self, source: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(source)
        settings = json.loads(source)
        splits = settings.get("pre_tokenizer") or {}
        self.by_word = not settings.get("normalizer") and all(splits.get(k) == v for k, v in BYTE_LEVEL.items())
        self.special = "|".join(re.escape(token["content"]) for token in settings.get("added_tokens", []))
        self.known: dict[str, bytes] = {}
        self.held = 0

    def whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("i", e.ids).tobytes() for e in found]

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all ``texts`` in order, and how many of them end with each text."""
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        data = b"".join(texts.cast(pa.large_binary()).to_pylist())
        starts = np.unique(np.append(0, ends))[:-1]
        if self.by_word and data:
            cuts = word_starts(np.frombuffer(data, np.uint8), starts)
            if self.special:
                spelled = pc.match_substring_regex(texts, self.special).to_numpy(zero_copy_only=False)
                inside = np.searchsorted(ends, cuts, side="right")
                cuts = cuts[~spelled[inside] | np.isin(cuts, starts)]
            starts = cuts
        offsets = np.append(starts, len(data)).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        return words, np.searchsorted(starts, ends)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed 32-bit integers."""
        ids, ends = self.encode_column(pa.array(texts, pa.string()))
        return [ids[a:b].tobytes() for a, b in zip([0, *ends], ends)]

    def encode_column(self, texts: pa.Array, end: Sequence[int] = ()) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts``, none NULL, each followed by ``end``, and where each text's ids end."""
        words, ends = self.words(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.held > REMEMBERED_CHARS:
            self.known = {w: self.known[w] for w in distinct if w in self.known}
            self.held = sum(map(len, self.known))
        new = [w for w in distinct if w not in self.known]
        self.held += sum(map(len, new))
        self.known.update(zip(new, self.whole(new)))
        found = [*map(self.known.__getitem__, distinct), array("i", end).tobytes()]
        places = np.append(0, np.cumsum([len(ids) // 4 for ids in found]))
        ids = pa.LargeListArray.from_arrays(pa.array(places), pa.array(np.frombuffer(b"".join(found), np.int32)))
        # the end ids are one more word after each text
        order = np.insert(coded.indices.to_numpy(), ends, len(distinct))
        sizes = np.cumsum(np.diff(places)[order])
        return ids.take(pa.array(order)).flatten().to_numpy(), sizes[ends + np.arange(len(ends))]


@lru_cache(maxsize=1)
def worker_encoder(source: str) -> Encoder:
    """The encoder of this worker process, which serves one task after another."""
    return Encoder(source)


def _text_slices(texts: pa.Array):
    """``texts`` in slices of about ``BYTES_AT_ONCE`` bytes."""
    first = size = 0
    for i, length in enumerate(pc.binary_length(texts).to_pylist()):
        size += length
        if size >= BYTES_AT_ONCE or i == len(texts) - 1:
            yield texts.slice(first, i + 1 - first)
            first, size = i + 1, 0


def with_token_ids(rows: DataFrame, tokenizer_file: str, end_id: int | None) -> DataFrame:
    """``(doc_id, part, start_in_part, n_tokens, ids)`` per row of ``rows(doc_id,
    text)``, in their order.  ``end_id`` follows every text; NULL counts as empty."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = rows.sparkSession.sparkContext.broadcast(file.read())
    zero = F.lit(0).cast("long")
    schema = rows.select("doc_id", F.lit(0).alias("part"), zero.alias("start_in_part"), zero.alias("n_tokens"),
                         F.array(F.lit(0)).alias("ids")).schema

    def encode(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = worker_encoder(shared.value)
        end = [] if end_id is None else [end_id]
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            first = 0
            for texts in _text_slices(batch.column(1).fill_null("")):
                ids, ends = encoder.encode_column(texts, end)
                sizes = np.diff(ends, prepend=0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(np.full(len(texts), part, np.int32)),
                     pa.array(start + ends - sizes), pa.array(sizes),
                     pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))],
                    schema.names)
                first += len(texts)
                start += int(ends[-1])

    return rows.mapInArrow(encode, schema)


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None,
                      deltas: bool = False, row_group_bytes: int = 64 << 20, page_rows: int = 1000) -> None:
    """Encode ``documents`` into Parquet files under ``path``, a new folder.

    Files and their rows follow ``doc_id``, NULL first; rows of equal ``doc_id``
    keep the order in which they are read, and are split over files like any
    others.  ``deltas`` stores ids as differences instead of a dictionary.  An
    empty table gives a folder without rows.
    """
    placed = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("position"))
    ordered = placed.repartitionByRange("doc_id", "position").sortWithinPartitions("doc_id", "position")
    (with_token_ids(ordered.select("doc_id", "text"), tokenizer_file, end_id).write
     .option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#ids.list.element", str(not deltas).lower())
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.page.row.count.limit", page_rows)
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` per stored document; ``start`` counts
    the ids of all documents before it.  Columns that are not used are not read."""
    rows = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per file
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return join_small(rows, parts, ["part"], "inner").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def with_ids_crc32(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32``, the CRC-32 of the ids as little-endian
    32-bit integers, in place of ``ids``."""
    kept = [c for c in tokens.columns if c != "ids"]
    schema = tokens.select(*kept, F.lit(0).cast("long").alias("ids_crc32")).schema

    def check(batches):
        for batch in batches:
            ids, ends = batch.column(len(kept)), batch.column(len(kept)).offsets.to_numpy()
            raw = ids.values.to_numpy().astype("<u4", copy=False)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([zlib.crc32(raw[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())],
                schema.names)

    return tokens.select(*kept, "ids").mapInArrow(check, schema)


def stored_document_tokens(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of all documents, each closed by an end id, and
    return place, number and checksum of each document's ids from the files.

    ``tokenizer_file`` defaults to that in the folder ``TOKENIZER_DIR`` names.
    """
    source = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    path = work_path(spark, "token_ids", fresh=True)
    write_token_files(spark.read.parquet(f"{base_dir}/documents.parquet"), path, source, END_ID)
    return with_ids_crc32(read_token_files(spark, path))
