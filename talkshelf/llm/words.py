"""Words of many texts at once: hashes, shingles, n-grams and sums, computed with numpy.

Words are runs of bytes other than white space (``\\x20``, ``\\x09`` to
``\\x0D``), with A-Z read as lower case. A word's hash is a polynomial in its
bytes, taken from running sums over the buffer, so no Python object is made
per word. Buffers are read in blocks cut between words, which bounds the memory
whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

U = np.uint64
BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, U)
    p[0] = 1
    return np.multiply.accumulate(p)


class WordHasher:
    """Word hashes of one text after another; keeps its tables of powers."""

    def __init__(self) -> None:
        self.up, self.down = _powers(_BASE, BLOCK + 1), _powers(_INVERSE, BLOCK + 1)

    def _block(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self.up):
            self.up, self.down = _powers(_BASE, len(data) + 1), _powers(_INVERSE, len(data) + 1)
        word = ~((data == 32) | ((data >= 9) & (data <= 13)))
        edge = np.flatnonzero(np.diff(np.concatenate(([False], word, [False]))))
        starts, ends = edge[::2], edge[1::2]
        low = data.astype(U) + U(32) * ((data >= 65) & (data <= 90)).astype(U)
        sums = np.concatenate((np.zeros(1, U), np.cumsum(low * self.up[: len(data)], dtype=U)))
        return mix((sums[ends] - sums[starts]) * self.down[starts])

    def text(self, data: np.ndarray) -> np.ndarray:
        """The hashes of the words of ``data`` (UTF-8 bytes), in order."""
        if len(data) <= BLOCK:
            return self._block(data)
        parts, at = [], 0
        while at < len(data):
            end = min(at + BLOCK, len(data))
            while end < len(data) and not (data[end] == 32 or 9 <= data[end] <= 13):
                end += 1
            parts.append(self._block(data[at:end]))
            at = end
        return np.concatenate(parts)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    n = min(size, len(words))
    total = np.full(len(words) - n + 1, n, U)
    for i in range(n):
        total = mix(total * U(0x100000001B3) + words[i : len(words) - n + 1 + i])
    return np.unique(total)


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow string column, without copies; null gives none."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for i, ok in enumerate(valid):
        yield data[offsets[i] : offsets[i + 1]] if ok else data[:0]


def row_slices(batch: pa.RecordBatch, column: int, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts ``batch`` into slices with about ``most`` bytes of text in ``column``."""
    ends = np.cumsum([len(t) + 1000 for t in text_bytes(batch.column(column))])
    start = 0
    while start < len(ends):
        held = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, held + most, "right")))
        yield batch.slice(start, end - start)
        start = end


def text_batches(column: pa.Array, most: int = 1 << 20) -> Iterator[list]:
    """The values of a column in lists of about ``most`` characters or list entries."""
    some, size = [], 0
    for value in column:
        some.append(value.as_py())
        size += len(some[-1] or "")
        if size > most:
            yield some
            some, size = [], 0
    if some:
        yield some


def character_grams(words: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of the word and hash of every run of ``size`` characters.

    Words count with a space before and after them; a space alone is no run.
    """
    text = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    gap = text == 32
    n = len(text) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, U)
    inside = ~gap[:n] if size == 1 else np.ones(n, bool)
    total = np.full(n, size, U)
    for i in range(size):
        total = total * U(_BASE) + text[i : i + n]
        if 0 < i < size - 1:
            inside &= ~gap[i : i + n]
    if size == 2:
        inside &= ~(gap[:n] & gap[1:])
    return (np.cumsum(gap)[:n] - 1)[inside], mix(total[inside])


class WordSums:
    """Adds up, text by text, the numbers that ``learn`` gives for each word.

    ``learn`` gets lists of new words and returns a row of ``width`` numbers
    for each. The first words, among them the frequent ones, are remembered up
    to ``limit`` bytes or so; in a language without spaces a word may be a whole text.
    """

    def __init__(self, width: int, learn: Callable[[list[str]], np.ndarray], limit: int = 32 << 20) -> None:
        self.learn, self.limit, self.held = learn, limit, 0
        self.known: dict[str, int] = {}
        self.rows = np.zeros((0, width))

    def __call__(self, texts: list[list[str]]) -> np.ndarray:
        before = len(self.known)
        new = list(set(chain.from_iterable(texts)).difference(self.known))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.rows = np.concatenate((self.rows, self.learn(new)))
            size = sum(map(len, new)) + 150 * len(new)
            self.held += size
        sizes = np.array(list(map(len, texts)), np.int64)
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
        out = np.zeros((len(texts), self.rows.shape[1]))
        if len(at):
            full = np.flatnonzero(sizes)
            out[full] = np.add.reduceat(self.rows[at], (np.cumsum(sizes) - sizes)[full])
        if new and self.held > self.limit:
            self.held -= size
            self.rows = self.rows[:before]
            for word in new:
                del self.known[word]
        return out
