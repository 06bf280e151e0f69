"""Exact duplicates by Grace hashing: texts are compared in full, in bounded memory.

Texts count as equal when they are identical after each run of white space
(``[\\x20\\x09-\\x0D]+``) is replaced by one space. The work has two levels:

* every input partition first folds its own copies, so a text held by a third
  of all rows leaves each partition once;
* the distinct texts are then hash-partitioned over the cluster and folded again.

Both levels run the same Grace hash join with itself: records fill an
open-addressing table that compares complete contents; when the table outgrows
its memory, it and the rest of the input are split into spill files by the next
bits of the hash, and each file is treated the same way.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.llm.storage import set_aside
from talkshelf.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
MEMORY_BYTES = 64 << 20
FAN_OUT_BITS = 4

#: text digest, normalised text, smallest id, number of rows
Record = tuple[str, str, int | None, int]


class TextTable:
    """Open-addressing hash table from complete texts to (smallest id, row count)."""

    def __init__(self) -> None:
        self.slots = [-1] * 1024
        self.entries: list[list] = []
        self.bytes = 0

    def _slot(self, digest: str, text: str) -> int:
        mask = len(self.slots) - 1
        at = int(digest[-15:], 16) & mask
        while (e := self.slots[at]) >= 0:
            entry = self.entries[e]
            if entry[0] == digest and entry[1] == text:
                break
            at = (at + 1) & mask
        return at

    def add(self, record: Record) -> None:
        digest, text, first, rows = record
        at = self._slot(digest, text)
        if (e := self.slots[at]) >= 0:
            entry = self.entries[e]
            if entry[2] is None or (first is not None and first < entry[2]):
                entry[2] = first
            entry[3] += rows
            return
        self.slots[at] = len(self.entries)
        self.entries.append([digest, text, first, rows])
        self.bytes += 4 * len(text) + 400
        if 2 * len(self.entries) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for i, entry in enumerate(self.entries):
                self.slots[self._slot(entry[0], entry[1])] = i


def _read_spill(path: str) -> Iterator[Record]:
    with open(path, "rb") as f:
        while True:
            try:
                yield pickle.load(f)
            except EOFError:
                return


def grace_fold(records: Iterable[Record], memory_bytes: int = MEMORY_BYTES, depth: int = 0) -> Iterator[Record]:
    """One record per distinct text, with the smallest id and the summed row count.

    At most ``memory_bytes`` of distinct texts are held at a time; copies take
    no memory. The spill files live in the task's temporary folder and go with it.
    """
    records = iter(records)
    table = TextTable()
    for record in records:
        table.add(record)
        if table.bytes > memory_bytes and len(table.entries) > 1 and depth < 12:
            break
    else:
        yield from map(tuple, table.entries)
        return
    with tempfile.TemporaryDirectory(prefix="grace-") as folder:
        names = [f"{folder}/{i}" for i in range(1 << FAN_OUT_BITS)]
        files = [open(name, "wb") for name in names]
        try:
            for source in (map(tuple, table.entries), records):
                for record in source:
                    pickle.dump(record, files[int(record[0][depth], 16)])
            del table
        finally:
            for f in files:
                f.close()
        for name in names:
            yield from grace_fold(_read_spill(name), memory_bytes, depth + 1)


ADDED = ["text_sha256", "keep_id", "group_size", "kept", "_text"]
_FIELDS = ["text_sha256", "text", "first_id", "rows"]


def _folder(memory_bytes: int, with_text: bool):
    names = _FIELDS if with_text else [f for f in _FIELDS if f != "text"]
    types = {"text_sha256": pa.string(), "text": pa.string(), "first_id": pa.int64(), "rows": pa.int64()}

    def batch(rows: list[Record]) -> pa.RecordBatch:
        columns = dict(zip(_FIELDS, zip(*rows)))
        return pa.RecordBatch.from_arrays([pa.array(columns[n], types[n]) for n in names], names)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (r for b in batches for r in zip(*(b.column(n).to_pylist() for n in _FIELDS)))
        rows, size = [], 0
        for record in grace_fold(records, memory_bytes):
            rows.append(record)
            size += len(record[1]) if with_text else 100
            if size > 4 << 20:
                yield batch(rows)
                rows, size = [], 0
        if rows:
            yield batch(rows)

    return fold


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                memory_bytes: int = MEMORY_BYTES) -> DataFrame:
    """One row per distinct normalised text: ``text_sha256``, ``first_id``, ``rows``."""
    read = _with_digest(docs, text_col).select(
        "text_sha256", F.col("_text").alias("text"), F.col(id_col).cast("long").alias("first_id"),
        F.lit(1).cast("long").alias("rows"),
    )
    schema = "text_sha256 string, text string, first_id long, rows long"
    partial = read.mapInArrow(_folder(memory_bytes, True), schema)
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = partial.repartition(n, "text_sha256")
    return dealt.mapInArrow(_folder(memory_bytes, False), "text_sha256 string, first_id long, rows long")


def _with_digest(docs: DataFrame, text_col: str) -> DataFrame:
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")
    return docs.withColumn("_text", text).withColumn("text_sha256", F.sha2("_text", 256))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    memory_bytes: int = MEMORY_BYTES) -> DataFrame:
    """Adds to every row ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``.

    Of rows with equal texts the one with the smallest id is kept. Null texts
    count as empty, and empty texts are equal to each other. Rows without an
    id are always kept, as are rows that repeat the kept id; an empty table
    gives an empty result. Columns of the input named like the added ones are
    replaced.
    """
    docs = docs.drop(*ADDED)
    groups = text_groups(docs, id_col, text_col, memory_bytes).select(
        F.col("text_sha256").alias("_sha"), F.col("first_id").alias("keep_id"), F.col("rows").alias("group_size"))
    marked = _with_digest(docs, text_col).drop("_text")
    marked = marked.join(groups, marked["text_sha256"] == groups["_sha"]).drop("_sha")
    return marked.withColumn("kept", F.coalesce(F.col(id_col) == F.col("keep_id"), F.lit(True)))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The kept rows of :func:`mark_duplicates`, with the columns of ``docs`` as they are."""
    renamed, original = set_aside(docs, ADDED)
    return mark_duplicates(renamed, id_col, text_col).where("kept").select(*original)


def exact_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the id that stays for its text."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return mark_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
