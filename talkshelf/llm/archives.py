"""Converting legacy ARC web archives to WARC, and reading WARC back.

An ARC file starts with a version block that names the fields of its record
headers; each record is one header line and as many bytes as the line declares.
Converted records get the identifier, timestamp, type and digests that WARC
asks for. Records whose payload was stored before become revisits that refer to
the first one. Files are read and written through Spark, so they may lie in any
store it reaches, plain or gzip-compressed (named ``.gz``). They are parsed while
they are read: a task holds some records at a time, never a whole archive.
"""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.llm.storage import stored

LINE, END = "\r\n", "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORDS_PER_FILE = 2000


def _next_line(stream: BinaryIO) -> bytes:
    """The next line that is not blank, or nothing at the end."""
    while line := stream.readline():
        if line.strip():
            return line.rstrip(b"\r\n")
    return b""


def _exactly(stream: BinaryIO, length: int) -> bytes:
    data = stream.read(length)
    if len(data) != length:
        raise ValueError(f"archive ends {length - len(data)} bytes early")
    return data


def arc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and content of every record after the version block."""
    first = _next_line(stream).decode("utf-8", "replace")
    if not first:
        return
    if not first.startswith("filedesc://"):
        raise ValueError("not an ARC file: no version block")
    block = _exactly(stream, int(first.rsplit(" ", 1)[1])).decode("utf-8", "replace").splitlines()
    version, names = block[0].split()[0], block[1].lower().split()
    if version not in ("1", "2"):
        raise ValueError(f"unknown ARC version {version!r}")
    while line := _next_line(stream):
        # Only the URL, which comes first, may hold spaces.
        values = line.decode("utf-8", "replace").rsplit(" ", len(names) - 1)
        if len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"bad ARC record header: {line[:200]!r}")
        yield dict(zip(names, values)), _exactly(stream, int(values[-1]))


def warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of every WARC record."""
    while line := _next_line(stream):
        if not line.startswith(b"WARC/"):
            raise ValueError(f"bad WARC record start: {line[:200]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, _exactly(stream, int(fields["content-length"]))


def _http(block: bytes) -> tuple[bytes | None, bytes]:
    """HTTP header and payload; no header when the block is not an HTTP response."""
    if not block.startswith(b"HTTP/"):
        return None, block
    head, gap, body = block.partition(b"\r\n\r\n")
    return head + gap, body


class _Feed(io.RawIOBase):
    """A file made of the chunks that an iterator gives."""

    def __init__(self, chunks: Iterator[memoryview]) -> None:
        self.chunks, self.rest = chunks, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not len(self.rest):
            chunk = next(self.chunks, None)
            if chunk is None:
                return 0
            self.rest = chunk
        n = min(len(buffer), len(self.rest))
        buffer[:n], self.rest = self.rest[:n], self.rest[n:]
        return n


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, line`` of all files in ``path``, those of a file together and in order.

    A compressed file is read by one task. Others may be read in several
    ranges at once, which are then brought back together, sorted on disk.
    """
    found = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line"),
        F.endswith(F.col("_metadata.file_name"), F.lit(".gz")).alias("packed"), F.col("_metadata.file_block_start").alias("start"))
    plain = found.where("NOT packed").withColumn("row", F.monotonically_increasing_id())
    plain = plain.repartition("file").sortWithinPartitions("file", "start", "row")
    return found.where("packed").select("file", "line").unionByName(plain.select("file", "line"))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, memoryview]]:
    """File and bytes of every run of lines that belong to one file."""
    for batch in batches:
        if not batch.num_rows:
            continue
        file = batch.column(0).to_numpy()
        # Large offsets: the lines of a batch may take more than 2 GB.
        nothing, end = (pa.scalar(s, pa.large_binary()) for s in (b"", b"\n"))
        lines = pc.binary_join_element_wise(batch.column(1).cast(pa.large_binary()), nothing, end)
        _, offsets, data = lines.buffers()
        offsets, data = np.frombuffer(offsets, np.int64)[lines.offset:], memoryview(data).cast("B")
        cuts = [0, *(np.flatnonzero(np.diff(file)) + 1).tolist(), len(file)]
        for lo, hi in zip(cuts, cuts[1:]):
            yield int(file[lo]), data[offsets[lo]:offsets[hi]]


def _parsed(lines: DataFrame, schema: pa.Schema, spark_schema: str, rows) -> DataFrame:
    def batch_of(some: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some, size = [], 0
        for _, chunks in groupby(_chunks(batches), itemgetter(0)):
            for row in rows(io.BufferedReader(_Feed(map(itemgetter(1), chunks)), 1 << 16)):
                some.append(row)
                size += len(row[-1])
                if size > 4 << 20:
                    yield batch_of(some)
                    some, size = [], 0
        if some:
            yield batch_of(some)
    return lines.mapInArrow(run, spark_schema)


_ARC = pa.schema([("url", pa.string()), ("ip", pa.string()), ("date", pa.string()), ("mime", pa.string()),
                  ("digest", pa.string()), ("head", pa.binary()), ("payload", pa.binary())])


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the ARC files in ``path``, with its payload's bare base32 SHA-1."""
    def rows(stream: BinaryIO) -> Iterator[tuple]:
        for fields, content in arc_records(stream):
            head, payload = _http(content)
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            yield (fields.get("url"), fields.get("ip-address"), fields.get("archive-date"), fields.get("content-type"),
                   digest, head, payload)

    return _parsed(_lines(spark, path), _ARC, "url string, ip string, date string, mime string, digest string, "
                   "head binary, payload binary", rows)


def http_field(head: Column, name: str) -> Column:
    """A field of an HTTP header, or null."""
    found = F.regexp_extract(head.cast("string"), rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit(""))


def convert(spark: SparkSession, arc_path: str, warc_path: str, order_field: str = "X-Record-Number",
            min_revisit_bytes: int = 0) -> None:
    """Writes the records of the ARC files in ``arc_path`` as gzip-compressed WARC files to ``warc_path``.

    Of records with equal payloads of at least ``min_revisit_bytes``, the
    first is stored whole and the others refer to it. The first has the
    smallest number in the HTTP field ``order_field``, then the earliest date.
    Records that are not HTTP responses are stored as resources.
    """
    records = read_arc(spark, arc_path)
    key = F.sha2(F.concat_ws("\n", "url", "date", "digest", F.coalesce(F.col("head").cast("string"), F.lit(""))), 256)
    uuid = F.concat_ws("-", *[F.substring(key, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    number = http_field(F.col("head"), order_field).try_cast("long")
    records = records.withColumn("record_id", F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")))
    order = F.struct(F.coalesce(number, F.lit((1 << 63) - 1)).alias("n"), F.coalesce("date", F.lit("")).alias("d"), "record_id")
    firsts = records.where((F.octet_length("payload") >= min_revisit_bytes) & F.col("head").isNotNull())
    firsts = stored(firsts.groupBy("digest").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select(F.col("digest").alias("_digest"), F.col("first.record_id").alias("first")), "first-payloads")
    both = records.join(firsts, records["digest"] == firsts["_digest"], "left")
    again = (F.col("first") != F.col("record_id")) & F.col("head").isNotNull() & (F.octet_length("payload") >= min_revisit_bytes)
    again = F.coalesce(again, F.lit(False))
    head, payload = F.coalesce(F.col("head").cast("string"), F.lit("")), F.col("payload").cast("string")
    block = F.when(again, head).otherwise(F.concat(head, payload))
    when = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    kind = F.when(again, "revisit").when(F.col("head").isNull(), "resource").otherwise("response")
    record = F.concat(
        F.lit(f"WARC/1.0{LINE}"),
        _field("WARC-Type", kind),
        _field("WARC-Record-ID", F.col("record_id")),
        _field("WARC-Date", when),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-IP-Address", F.col("ip")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _field("X-Payload-Length", F.octet_length("payload").cast("string")),
        _field("WARC-Profile", F.when(again, PROFILE)),
        _field("WARC-Refers-To", F.when(again, F.col("first"))),
        _field("Content-Type", F.when(F.col("head").isNull(), F.col("mime")).otherwise("application/http; msgtype=response")),
        _field("Content-Length", F.octet_length(block).cast("string")),
        F.lit(LINE), block)
    # The line separator is the two line breaks that end a WARC record.
    (both.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(warc_path))


_WARC = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("date", pa.string()),
                   ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.string()),
                   ("head", pa.binary()), ("payload", pa.binary())])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files in ``path``.

    A revisit's ``payload`` is empty; its digest and length are those of the
    payload it refers to. Digests of other records are computed from what is stored.
    """
    def rows(stream: BinaryIO) -> Iterator[tuple]:
        for fields, block in warc_records(stream):
            kind = fields.get("warc-type")
            head, payload = _http(block) if kind in ("response", "revisit") else (None, block)
            if kind == "revisit":
                digest, size = fields.get("warc-payload-digest", "").removeprefix("sha1:"), fields.get("x-payload-length")
                size = int(size) if size else None
            else:
                digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
            yield (fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-date"), digest, size,
                   fields.get("warc-refers-to"), head, payload)

    return _parsed(_lines(spark, path), _WARC, "record_id string, record_type string, url string, date string, "
                   "payload_digest string, payload_bytes long, refers_to string, head binary, payload binary", rows)
