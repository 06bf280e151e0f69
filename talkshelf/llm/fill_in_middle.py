"""Fill-in-the-middle: texts cut in three and put together so that the middle comes last.

Where to cut is drawn per document in units (characters or words), so every
text's units must be counted and the drawn ones found:

1. A rolling hash cuts the bytes of a text into chunks at places that depend on
   the bytes around them only, so passages that many texts share become the
   same chunks wherever they stand.
2. A cache, keyed by a chunk's complete content, keeps its summary: how many
   units start in it, and whether it starts and ends inside one. Shared
   chunks are counted once.
3. Adding up the summaries tells which chunk holds a cut; only that one is
   searched.

The parts are marked ``<P>`` (prefix), ``<S>`` (suffix) and ``<M>`` (middle).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.llm.words import text_bytes
from talkshelf.sources.tables import read_table

MARKS = "<[PSM]>"
#: Chunks end where ROLL_BITS bits of the hash of the last 16 bytes are zero, after LONGEST bytes at the latest.
ROLL_BITS, LONGEST = 9, 8192
CACHE_BYTES = 32 << 20
_GEAR = np.random.default_rng(1).integers(0, 1 << 32, 256, np.uint32)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where the chunks of ``data`` (bytes) end, the last one at its end."""
    roll = _GEAR[data]
    for shift in (1, 2, 4, 8):  # doubles the number of bytes that count: 2, 4, 8, 16
        roll[shift:] += roll[:-shift] << np.uint32(shift)
    ends = np.flatnonzero(roll >> np.uint32(32 - ROLL_BITS) == 0) + 1
    ends = np.union1d(ends, [len(data)])
    gaps = np.diff(ends, prepend=0)
    if len(data) and gaps.max() > LONGEST:
        starts = ends - gaps
        extra = [np.arange(s + LONGEST, e, LONGEST) for s, e in zip(starts[gaps > LONGEST], ends[gaps > LONGEST])]
        ends = np.union1d(ends, np.concatenate(extra))
    return ends


def _unit_bytes(data: np.ndarray, unit: str) -> np.ndarray:
    """Marks the bytes in which a character starts, or those that belong to a word."""
    if unit == "characters":
        return (data & 0xC0) != 0x80
    return ~((data == 32) | ((data >= 9) & (data <= 13)))


class UnitFinder:
    """Counts and finds the units of one text after another, remembering chunks.

    The cache is emptied when its chunks exceed ``cache_bytes``.
    """

    def __init__(self, unit: str = "characters", cache_bytes: int = CACHE_BYTES) -> None:
        if unit not in ("characters", "words"):
            raise ValueError(f"unit must be characters or words, not {unit}")
        self.unit, self.room = unit, cache_bytes
        self.summaries: dict[bytes, tuple[int, bool, bool]] = {}
        self.held = 0

    def starts(self, chunk: bytes) -> np.ndarray:
        """Offsets in ``chunk`` at which a unit starts, if none is open before it."""
        marked = _unit_bytes(np.frombuffer(chunk, np.uint8), self.unit)
        if self.unit == "words":
            marked = marked & ~np.concatenate(([False], marked[:-1]))
        return np.flatnonzero(marked)

    def summary(self, chunk: bytes) -> tuple[int, bool, bool]:
        """Number of units that start in ``chunk``; whether it starts and ends inside a word."""
        found = self.summaries.get(chunk)
        if found is None:
            edges = _unit_bytes(np.frombuffer(chunk[:1] + chunk[-1:], np.uint8), self.unit)
            words = self.unit == "words"
            found = len(self.starts(chunk)), bool(edges[0]) and words, bool(edges[1]) and words
            if self.held + len(chunk) > self.room:
                self.summaries.clear()
                self.held = 0
            self.summaries[chunk] = found
            self.held += len(chunk)
        return found

    def cut(self, data: np.ndarray, place) -> tuple[int, list[int], list[int]]:
        """The number of units ``n``, the sorted units ``place(n)``, and the bytes at which they start.

        Unit ``n`` is the end of the text.
        """
        raw, at, count, open_before = data.tobytes(), 0, 0, False
        chunks = []
        for end in chunk_ends(data).tolist() if len(data) else ():
            number, starts_inside, ends_inside = self.summary(raw[at:end])
            joined = open_before and starts_inside  # a word that runs across the chunks' border counts once
            chunks.append((count, at, end, joined))
            count += number - joined
            at, open_before = end, ends_inside
        wanted = sorted(place(count))
        found, k = [], len(chunks) - 1
        for unit in reversed(wanted):
            if unit >= count:
                found.append(len(raw))
                continue
            while chunks[k][0] > unit:
                k -= 1
            first, start, end, joined = chunks[k]
            found.append(start + int(self.starts(raw[start:end])[unit - first + joined]))
        return count, wanted, found[::-1]


def _transformed(unit: str, plain_percent: int, spm_percent: int):
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        finder = UnitFinder(unit)
        for texts, draws in batches:
            rows = []
            for data, draw in zip(text_bytes(texts), draws.to_pylist()):
                n, (a, b), (i, j) = finder.cut(data, lambda n: (draw[0] % (n + 1), draw[1] % (n + 1)))
                raw = data.tobytes()
                if not raw or b"<P>" in raw or b"<S>" in raw or b"<M>" in raw or draw[2] % 100 >= 100 - plain_percent:
                    rows.append((n, "plain", None, None, raw))
                    continue
                prefix, middle, suffix = raw[:i], raw[i:j], raw[j:]
                if draw[3] % 100 < spm_percent:
                    rows.append((n, "spm", a, b - a, b"<S>" + suffix + b"<P>" + prefix + b"<M>" + middle))
                else:
                    rows.append((n, "psm", a, b - a, b"<P>" + prefix + b"<S>" + suffix + b"<M>" + middle))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.StructArray.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64()),
                 pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.binary()).view(pa.string())],
                ["n", "form", "prefix_units", "middle_units", "output"])
    return run


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "characters",
                   plain_percent: int = 10, spm_percent: int = 20, seed: int = 1) -> DataFrame:
    """Adds ``n``, ``form``, ``prefix_units``, ``middle_units`` and ``output`` to every row.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) for
    ``spm_percent`` of the rows that are not ``plain``, and ``plain`` (the text
    as it is) for ``plain_percent`` of all rows, for empty texts and for texts that
    hold one of the marks. What is drawn depends on ``seed`` and the id alone:
    rows that share an id share their draws, and a null id counts as empty
    text. Null texts count as empty. Texts of any length are cut; a
    text and its output are held in memory once each. Columns named like the added ones
    are replaced.
    """
    added = ["n", "form", "prefix_units", "middle_units", "output"]
    others = [c for c in docs.columns if c not in added]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])
    transform = F.arrow_udf(_transformed(unit, plain_percent, spm_percent),
                            "n long, form string, prefix_units long, middle_units long, output string")
    cut = docs.select("*", transform(F.coalesce(F.col(text_col), F.lit("")), draws).alias("_cut"))
    return cut.select(*others, *[f"_cut.{c}" for c in added])


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, MARKS)
    psm, spm = (F.concat(*[F.get(parts, F.lit(i)) for i in order]) for order in ((1, 3, 2), (2, 3, 1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def document_middles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every document is cut, and digests of what it becomes and of the text made back from that."""
    cut = fill_in_middle(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
