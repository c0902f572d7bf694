"""Secrets in texts, also behind layers of encoding.

Each text is scanned for assignments, access keys and long hex strings.  Then
encoded stretches (percent and Unicode escapes, base64, compressed data) are
unwrapped one after another until nothing new appears, each layer is scanned
again, and what it holds is mapped back to the characters it came from.
"""

from __future__ import annotations

import binascii
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
#: A run of base64 and the lines that go on with it, each alone on its line.
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}+(?:[\x20\t]*\r?\n[\x20\t]*[A-Za-z0-9+/_-]++(?=={0,2}[\"'`<),;]*[\x20\t]*(?:\r?\n|\Z)))*={0,2}")
_LINE = re.compile(r"[^\s]+")
#: The first characters of gzip and zlib data in base64.
_PACKED = re.compile(r"H4sI|e[A-P]")
#: Readable stretches that can hold a secret or a further layer.
_READABLE = re.compile(rb"(?:[\t\r\n\x20-\x7e]|[\xc2-\xf4][\x80-\xbf]{1,3}){14,}+")
PLACEHOLDER = "[secret]"
#: Largest size that one compressed stretch is unpacked to; the rest of it is
#: unpacked and scanned piece by piece.
PIECE_BYTES = 1 << 24
_OVERLAP = 4096

Span = tuple[int, int, str]


def scan(text: str) -> Iterator[Span]:
    """``(start, end, kind)`` of plain secrets, leftmost first per kind."""
    for match in _ASSIGN.finditer(text):
        if len(match[2]) >= 8:
            yield match.start(), match.end(), "assign"
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for match in pattern.finditer(text):
            yield match.start(), match.end(), kind


class _Places:
    """Where the characters of a layer began in the layer it was made from."""

    def __init__(self):
        self.here, self.there = [], []

    def add(self, here: int, there: int) -> None:
        """From ``here`` on, characters follow each other as from ``there`` on."""
        self.here.append(here)
        self.there.append(there)

    def __getitem__(self, i: int) -> int:
        k = bisect_right(self.here, i) - 1
        return self.there[k] + i - self.here[k]


def _unescape(text: str) -> tuple[str, _Places]:
    """``text`` with all escapes decoded in place."""
    out, size, places, last = [], 0, _Places(), 0
    for match in _ESCAPES.finditer(text):
        places.add(size, last)
        out.append(text[last:match.start()])
        size += len(out[-1])
        run, last = match[0], match.end()
        if run[1] == "u":
            units = bytes.fromhex(run.replace("\\u", ""))
            decoded, encoding, width, per = units.decode("utf-16-be", "replace"), "utf-16-be", 6, 2
        else:
            raw = bytes.fromhex(run.replace("%", "").replace("\\x", ""))
            decoded, encoding, width, per = raw.decode("utf-8", "replace"), "utf-8", 3 if run[0] == "%" else 4, 1
        at = match.start()
        for i, char in enumerate(decoded, size):
            places.add(i, min(at, match.end()))
            at += width * (1 if char == "�" else len(char.encode(encoding, "replace")) // per)
        out.append(decoded)
        size += len(decoded)
    places.add(size, last)
    return "".join([*out, text[last:]]), places


def _inflate(raw: bytes) -> Iterator[bytes]:
    """Pieces of a gzip or zlib stream, each begun with the end of the last."""
    stream, rest, tail = zlib.decompressobj(47), raw, b""
    try:
        while rest and not stream.eof:
            piece = stream.decompress(rest, PIECE_BYTES)
            rest = stream.unconsumed_tail
            yield tail + piece
            tail = piece[-_OVERLAP:]
    except zlib.error:
        return


def _unpack(encoded: str) -> Iterator[tuple[int, int, str]]:
    """``(start, end, text)`` of readable texts within base64, compressed or not.

    Lines are joined.  Data begins with the stretch or a line, or after a
    character that also separates the parts of a path; four ways to align the
    decoder cover every such start.
    """
    joined, places, starts = [], _Places(), set()
    size = 0
    for line in _LINE.finditer(encoded):
        places.add(size, line.start())
        starts.add(size)
        joined.append(line[0])
        size += len(line[0])
    letters = "".join(joined).rstrip("=").replace("-", "+").replace("_", "/")

    def begins(at: int) -> bool:
        return at in starts or letters[at - 1] in "+/"

    packed = [match.start() for match in _PACKED.finditer(letters) if begins(match.start())]
    for shift in range(min(4, len(letters))):
        plain = letters[shift:len(letters) - ((len(letters) - shift) % 4 == 1)]
        raw = binascii.a2b_base64(plain + "=" * (-len(plain) % 4))
        for at in packed:
            first = (at - shift) // 4 * 3
            if at % 4 == shift and (raw[first:first + 2] == b"\x1f\x8b" or int.from_bytes(raw[first:first + 2]) % 31 == 0):
                for piece in _inflate(raw[first:]):
                    yield places[at], len(encoded), piece.decode("utf-8", "ignore")
        for match in _READABLE.finditer(raw):
            low, high = shift + -(-match.start() // 3) * 4, shift + -(-match.end() // 3) * 4
            start = next((at for at in range(low, min(high, len(letters)), 4) if begins(at)), None)
            if start is not None:
                end = len(encoded) if match.end() == len(raw) else places[min(high, len(letters)) - 1] + 1
                yield places[start], end, raw[(start - shift) // 4 * 3:match.end()].decode("utf-8", "ignore")


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Plain secrets, and all secrets with those found in decoded layers.

    Each layer is kept with the way back to ``text``: the maps of the escapes
    decoded on the way to it, innermost first, or, for what came out of base64
    or compressed data, the whole stretch it stands for.  Escapes are decoded in
    place, so that a key word and its value stay together.  A layer seen before
    at the same place ends a cycle.
    """
    def place(way: tuple | None, whole: tuple[int, int] | None, start: int, end: int) -> tuple[int, int]:
        if whole:
            return whole
        while way:
            inner, way = way
            start, end = inner[start], max(inner[end], inner[start] + 1)
        return start, end

    plain = sorted(scan(text), key=lambda s: (s[0], KINDS.index(s[2])))
    found, seen, work = set(plain), set(), [(text, None, None)]
    while work:
        layer, way, whole = work.pop()
        if layer is not text:
            found.update((*place(way, whole, start, end), kind) for start, end, kind in scan(layer))
        if ("%" in layer or "\\" in layer) and _ESCAPES.search(layer):
            decoded, inner = _unescape(layer)
            if (decoded, at := place(way, whole, 0, len(layer))) not in seen:
                seen.add((decoded, at))
                work.append((decoded, (inner, way), whole))
        for match in _BASE64.finditer(layer):
            for start, end, decoded in _unpack(match[0]):
                at = place(way, whole, match.start() + start, match.start() + end)
                if (decoded, at) not in seen:
                    seen.add((decoded, at))
                    work.append((decoded, None, at))
    return plain, sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each stretch of overlapping spans replaced by a placeholder."""
    out, last = [], 0
    for start, end, _ in sorted(spans):
        if start >= last:
            out += [text[last:start], PLACEHOLDER]
        last = max(last, end)
    return "".join([*out, text[last:]])


def scan_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the arrays ``plain`` and ``spans`` of ``kind:start:end``
    (code points, end exclusive) for every row; NULL texts have none."""
    rows = documents.select("doc_id", "text")
    listed = F.array().cast("array<string>")
    schema = rows.select("doc_id", listed.alias("plain"), listed.alias("spans")).schema

    def find(batches):
        for batch in batches:
            found = [find_secrets(t.as_py() or "") for t in batch.column(1)]
            columns = [pa.array([[f"{kind}:{a}:{b}" for a, b, kind in row[i]] for row in found],
                                pa.list_(pa.string())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "plain", "spans"])

    return rows.mapInArrow(find, schema)


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with all secrets in ``text`` replaced; ``n_chars`` follows."""
    place = documents.columns.index("text")

    def clean(batches):
        for batch in batches:
            texts = [t if t is None else redact(t, find_secrets(t)[1]) for t in (v.as_py() for v in batch.column(place))]
            columns = list(batch.columns)
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    cleaned = documents.mapInArrow(clean, documents.schema)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else cleaned


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, digest and places of the secrets in every document."""
    def number(kind: str):
        return F.size(F.filter("plain", lambda span: span.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")

    found = scan_secrets(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select(
        "doc_id", *(number(kind) for kind in KINDS),
        F.sha2(F.array_join("plain", ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join("spans", ",").alias("spans"))
