"""Web archives packaged as ZIP files: written from pages and read in place.

An archive holds one stored member of compressed WARC records and one stored
index of where each record lies.  The reader finds members through the central
directory, ZIP64 fields included, and slices single records out of the archive
without unpacking it.  Archives are rows ``(path, content)``, the shape in which
Spark reads binary files, so they can lie in any store Spark can read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.joins import join_small
from martlake.session import cut_lineage, work_path

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Compressed bytes after which a new archive is begun.
ARCHIVE_BYTES = 1 << 24
_SCHEMA = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "payload binary")


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One compressed record; a revisit carries no payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = b"" if revisit else b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{json.dumps(page_id)}>",
              "WARC-Target-URI": json.dumps(url), "WARC-Payload-Digest": f"sha1:{digest}",
              "X-Payload-Length": len(payload), "Content-Length": len(block)}
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{json.dumps(refers_to)}>"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def read_record(packed: bytes) -> tuple:
    """The values of ``_SCHEMA``."""
    head, _, rest = gzip.decompress(packed).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block, revisit = rest[:int(fields["Content-Length"])], fields["WARC-Type"] == "revisit"
    number = lambda name: json.loads(fields[name][len("<urn:page:"):-1])
    return (number("WARC-Record-ID"), json.loads(fields["WARC-Target-URI"]), int(fields["X-Payload-Length"]),
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"],
            number("WARC-Refers-To") if revisit else None, None if revisit else block.partition(b"\r\n\r\n")[2])


def package(records: list[bytes]) -> bytes:
    out, offset, index = io.BytesIO(), 0, []
    for record in records:
        index.append(json.dumps({"offset": offset, "length": len(record)}))
        offset += len(record)
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr(RECORDS, b"".join(records))
        archive.writestr(INDEX, "\n".join(index))
    return out.getvalue()


def stored_members(content: memoryview) -> dict[str, tuple[int, int]]:
    """Start and size of each uncompressed member, by the central directory."""
    tail = max(0, len(content) - 65_557)
    end = tail + bytes(content[tail:]).rfind(b"PK\x05\x06")
    if end < tail:
        raise ValueError("no central directory: not a ZIP archive")
    count, _, at = struct.unpack_from("<HII", content, end + 10)
    if (count == 0xFFFF or at == 0xFFFFFFFF) and bytes(content[end - 20:end - 16]) == b"PK\x06\x07":
        wide = struct.unpack_from("<Q", content, end - 12)[0]
        count, _, at = struct.unpack_from("<QQQ", content, wide + 32)
    members = {}
    for _ in range(count):
        method, = struct.unpack_from("<H", content, at + 10)
        packed, size, n_name, n_extra, n_note = struct.unpack_from("<IIHHH", content, at + 20)
        start, = struct.unpack_from("<I", content, at + 42)
        name = bytes(content[at + 46:at + 46 + n_name]).decode()
        extra, stop = at + 46 + n_name, at + 46 + n_name + n_extra
        while extra + 4 <= stop:
            kind, length = struct.unpack_from("<HH", content, extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{length // 8}Q", content, extra + 4))
                size, packed, start = (next(wide) if v == 0xFFFFFFFF else v for v in (size, packed, start))
            extra += 4 + length
        if method == 0:
            local_name, local_extra = struct.unpack_from("<HH", content, start + 26)
            members[name] = (start + 30 + local_name + local_extra, size)
        at = stop + n_note
    return members


def read_archive(content: bytes) -> Iterator[tuple]:
    view = memoryview(content)
    members = stored_members(view)
    (records, _), (index, size) = members[RECORDS], members[INDEX]
    for line in bytes(view[index:index + size]).splitlines():
        entry = json.loads(line)
        start = records + entry["offset"]
        yield read_record(bytes(view[start:start + entry["length"]]))


def write_archives(pages: DataFrame) -> DataFrame:
    """``(path, content)`` archives of all rows of ``pages``.

    Of pages with equal html, that with the largest ``page_id`` holds it and the
    others refer to it.  NULL html is an empty payload; rows that repeat the
    largest id all hold it.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("key", F.sha1("html"))
    holders = cut_lineage(rows.groupBy("key").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
                          .where("n > 1").drop("n"))

    def write(batches):
        held, size = [], 0
        for batch in batches:
            for page, url, html, holder, revisit in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(make_record(page, url, html.encode("utf-8", "replace"), holder, revisit))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield archive(held)
                    held, size = [], 0
        if held:
            yield archive(held)

    def archive(records):
        content = package(records)
        name = hashlib.sha1(content).hexdigest() + ".wacz"
        return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([content], pa.binary())], ["path", "content"])

    known = F.col("holder").isNotNull() & ~F.col("holder").eqNullSafe(F.col("page_id"))
    return (join_small(rows, holders, ["key"]).select("page_id", "url", "html", "holder", known.alias("revisit"))
            .mapInArrow(write, "path string, content binary"))


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives, in the columns of ``_SCHEMA``."""
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def read(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for row in read_archive(content.as_py()):
                    rows.append(row)
                    if len(rows) == 256:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    return archives.select("content").mapInArrow(read, _SCHEMA)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to archives, then read back what each record says."""
    path = work_path(spark, "archives", fresh=True)
    write_archives(spark.read.parquet(f"{base_dir}/pages.parquet")).write.parquet(path)
    return read_archives(spark.read.parquet(path)).drop("url", "payload")
