"""SentencePiece encoding and decoding of whole texts by suffix-array matching.

A batch of texts is cut where no piece of the vocabulary can reach across, and
its distinct parts that were not met before are put end to end. A suffix array
over that string answers, by binary search, where each piece of the vocabulary
occurs; the occurrences, sorted by position, are the edges of a graph, and one
pass relaxes them from left to right, in all parts side by side.

For byte-pair models the relaxation keeps an edge when the merges of its piece
and of the piece before it would not have joined across their border. Exactly
one chain of edges passes that test, and it is what merging pair by pair gives.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.llm.words import text_batches
from talkshelf.sources.tables import read_table

SPACE = "▁"
ROWS = 2000  # in a batch that is encoded at once
DEPTH = 16  # characters by which suffixes are sorted; no piece is longer
UNKNOWN = 1 << 20  # plus the character's code point
START, NONE, PAIR = UNKNOWN - 1, -1, 1 << 22


def four_characters(columns) -> np.ndarray:
    """Four 16-bit character numbers as one 64-bit key in the same order."""
    a, b, c, d = (np.asarray(x, np.uint64) for x in columns)
    return (a << np.uint64(48)) | (b << np.uint64(32)) | (c << np.uint64(16)) | d


def suffix_order(keys: np.ndarray) -> np.ndarray:
    """Positions sorted by the DEPTH characters that start there, by prefix doubling."""
    step = 4
    while True:
        order = np.argsort(keys)
        if step >= DEPTH:
            return order
        ordered = keys[order]
        rank = np.empty(len(keys), np.uint64)
        rank[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1])))
        after = np.concatenate((rank[step:], np.zeros(step, np.uint64)))
        keys = (rank << np.uint64(32)) | after
        step *= 2


def _search(keys: np.ndarray, order: np.ndarray, wanted: list[np.ndarray]) -> np.ndarray:
    """For every wanted string, how many suffixes sort before it; all are searched at once."""
    low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(order))
    while (low < high).any():
        middle = (low + high) // 2
        at = order[np.minimum(middle, len(order) - 1)]
        less, same = np.zeros(len(low), bool), np.ones(len(low), bool)
        for k, want in enumerate(wanted):
            have = keys[np.minimum(at + 4 * k, len(keys) - 1)]
            less |= same & (have < want)
            same &= have == want
        less &= low < high
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
    return low


class PieceModel:
    """The vocabulary of a byte-pair SentencePiece model, with each piece's last merge."""

    def __init__(self, content: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.content = content
        model = SentencePieceProcessor(model_proto=content)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = {i: model.id_to_piece(i) for i in plain}
        self.text = [b""] * len(ids)
        for i, piece in self.pieces.items():
            self.text[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.text[i] = bytes([value])
        self.rank = {self.pieces[i]: -model.get_score(i) for i in plain if len(self.pieces[i]) > 1}
        self.parts: dict[str, tuple[str, str]] = {}
        for piece in list(self.rank):
            symbols, last = self._merged(piece)
            if len(symbols) == 1:
                self.parts[piece] = last
        # A piece that merging never builds is never used.
        self.pieces = {i: p for i, p in self.pieces.items() if len(p) == 1 or p in self.parts}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces.values()):
            raise ValueError("pieces that run on after a space are not supported")

    def _merged(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """The symbols left when no pair can be joined, and the last pair joined."""
        symbols, last = list(text), None
        while True:
            found = [(r, i) for i in range(len(symbols) - 1) if (r := self.rank.get(symbols[i] + symbols[i + 1])) is not None]
            if not found:
                return symbols, last
            i = min(found)[1]
            last = (symbols[i], symbols[i + 1])
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    def keeps_border(self, left: str, right: str) -> bool:
        """Whether merging leaves ``left`` and ``right`` apart when they stand side by side."""
        limit = float("inf")
        while True:
            joined = self.rank.get(left + right)
            if joined is not None and joined < limit:
                return False
            # Undo the later of the two last merges; ties were merged from the left.
            a, b = self.rank.get(left, -1.0), self.rank.get(right, -1.0)
            if a < 0 and b < 0:
                return True
            if a > b:
                limit, left = a, self.parts[left][1]
            else:
                limit, right = b + 0.5, self.parts[right][0]


class PieceEncoder:
    """Encodes and decodes batches of texts; remembers the first ``limit`` parts it meets."""

    CUT = re.compile(f"(?<=[^{SPACE}])(?={SPACE})")

    def __init__(self, model: PieceModel, limit: int = 250_000) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model, self.limit = model, limit
        self.normalize = SentencePieceProcessor(model_proto=model.content).normalize
        self.longest = max(map(len, model.pieces.values()), default=1)
        self.ids = np.array(list(model.pieces), np.int64)
        self.lengths = np.array([len(p) for p in model.pieces.values()], np.int64)
        # Characters are numbered in 16 bits: 1 for those without a piece, then the vocabulary's.
        letters = sorted({ord(c) for p in model.pieces.values() for c in p})
        self.number = np.ones(0x110000, np.uint16)
        self.number[letters] = np.arange(2, len(letters) + 2)
        self.number[0] = 0
        self.single = np.zeros(len(letters) + 2, bool)
        self.single[self._numbers("".join(p for p in model.pieces.values() if len(p) == 1))] = True
        self.single[0] = True
        if self.longest > DEPTH:
            raise ValueError(f"pieces of more than {DEPTH} characters are not supported")
        self.low, self.high = (self._piece_keys(model.pieces.values(), fill) for fill in (0, 0xFFFF))
        self.high[-1][self.lengths == DEPTH] += np.uint64(1)
        self.seen: dict[str, tuple[int, ...]] = {}
        self.pairs, self.keeps = np.full(1, -1, np.int64), np.zeros(1, bool)

    def _numbers(self, text: str) -> np.ndarray:
        return self.number[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]

    def _piece_keys(self, pieces, fill: int) -> list[np.ndarray]:
        """Pieces filled up to DEPTH characters, four characters to a key."""
        table = np.full((len(pieces), DEPTH), fill, np.uint16)
        for i, piece in enumerate(pieces):
            table[i, : len(piece)] = self._numbers(piece)
        return [four_characters(table[:, k : k + 4].T) for k in range(0, DEPTH, 4)]

    def _edges(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and piece of every occurrence of every piece."""
        codes = self._numbers(text + "\0" * (2 * DEPTH))
        n = len(codes) - 3
        keys = four_characters([codes[k : n + k] for k in range(4)])
        order = suffix_order(keys)
        first = _search(keys, order, self.low)
        count = _search(keys, order, self.high) - first
        hits = np.repeat(np.arange(len(first)), count)
        at = order[np.arange(len(hits)) - np.repeat(np.cumsum(count) - count, count) + first[hits]]
        unknown = np.flatnonzero(~self.single[codes[: len(text)]])
        start = np.concatenate((at, unknown))
        length = np.concatenate((self.lengths[hits], np.ones(len(unknown), np.int64)))
        piece = np.concatenate((self.ids[hits], [UNKNOWN + ord(text[i]) for i in unknown])).astype(np.int64)
        return start, length, piece

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each ``left`` piece and the ``right`` piece after it apart."""
        pairs = left * PAIR + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        missing = self.pairs[at] != pairs
        if missing.any():
            new, pieces = np.unique(pairs[missing]), self.model.pieces
            keeps = [a >= START or b >= START or self.model.keeps_border(pieces[a], pieces[b])
                     for a, b in zip((new // PAIR).tolist(), (new % PAIR).tolist())]
            place = np.searchsorted(self.pairs, new)
            self.pairs, self.keeps = np.insert(self.pairs, place, new), np.insert(self.keeps, place, keeps)
            at = np.searchsorted(self.pairs, pairs)
        return self.keeps[at]

    def _learn(self, parts: list[str]) -> None:
        """Encodes parts that were not met before, all of them side by side."""
        text = "\0".join(parts) + "\0"
        size = np.array(list(map(len, parts)), np.int64)
        first = np.cumsum(size + 1) - size - 1
        start, length, piece = self._edges(text)
        offset = start - np.repeat(first, size + 1)[start]
        order = np.argsort(offset.astype(np.uint16) if size.max() < 1 << 16 else offset, kind="stable")
        start, length, piece = start[order], length[order], piece[order]
        steps = np.searchsorted(offset[order], np.arange(size.max() + 1))
        last, back = np.full(len(text) + 1, NONE), np.zeros(len(text) + 1, np.int64)
        last[first] = START
        for low, high in zip(steps[:-1], steps[1:]):
            at, p = start[low:high], piece[low:high]
            ok = np.flatnonzero(last[at] != NONE)
            ok = ok[self._apart(last[at[ok]], p[ok])]
            end = at[ok] + length[low:high][ok]
            last[end], back[end] = p[ok], at[ok]
        part, at, found = np.arange(len(parts)), first + size, []
        while len(part):
            found.append((part, last[at]))
            at = back[at]
            more = at > first[part]
            part, at = part[more], at[more]
        part, piece = (np.concatenate(x[::-1]) for x in zip(*found))
        order = np.argsort(part, kind="stable")
        ends, piece = np.searchsorted(part[order], np.arange(len(parts) + 1)), piece[order]
        ids = piece.astype(np.int32).tobytes()
        self.seen.update(zip(parts, (ids[4 * a : 4 * b] for a, b in itertools.pairwise(ends.tolist()))))
        for i in np.unique(part[order][piece > START]).tolist():
            own = [self._spelled(p - UNKNOWN) if p > START else [p] for p in piece[ends[i] : ends[i + 1]].tolist()]
            self.seen[parts[i]] = np.array(list(itertools.chain.from_iterable(own)), np.int32).tobytes()

    def _spelled(self, code: int) -> list[int]:
        """The byte pieces of a character that has no piece."""
        return [self.model.bytes[b] for b in chr(code).encode("utf-8", "replace")]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The piece ids of every text."""
        # A zero character separates parts below; no piece holds one.
        cut = [[q for p in self.CUT.split(t) for q in re.split("(\0)", p) if q] if "\0" in t else self.CUT.split(t)
               for t in map(self.normalize, texts)]
        self.seen.setdefault("", b"")
        self.seen.setdefault("\0", np.array(self._spelled(0), np.int32).tobytes())
        new = list(set(itertools.chain.from_iterable(cut)).difference(self.seen))
        for i in range(0, len(new), 20_000):
            self._learn(new[i : i + 20_000])
        found = [np.frombuffer(b"".join(map(self.seen.__getitem__, parts)), np.int32) for parts in cut]
        if len(self.seen) > self.limit:
            for part in new:
                del self.seen[part]
        return found

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, without the space that encoding puts first."""
        text = b"".join(map(self.model.text.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


@functools.lru_cache(maxsize=1)
def _encoder(model: PieceModel) -> PieceEncoder:
    """One encoder for all tasks of a worker, so that later ones know the frequent parts."""
    return PieceEncoder(model)


def load_model(path: str) -> PieceModel:
    with open(path, "rb") as f:
        return PieceModel(f.read())


def _converted(docs: DataFrame, model: PieceModel, source: str, added: dict[str, tuple]) -> DataFrame:
    """Adds columns one after the other, each made of the one before it, in one pass over small batches."""
    docs = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                columns = [part.column(at)]
                for convert, _ in added.values():
                    columns.append(convert(encoder, columns[-1]))
                yield pa.RecordBatch.from_arrays([*part.columns, *columns[1:]], [*part.schema.names, *added])

    schema = docs.select("*", *[F.lit(None).cast(kind).alias(name) for name, (_, kind) in added.items()]).schema
    for field in schema.fields:
        field.nullable = True
    return docs.mapInArrow(run, schema)


def _encoded(encoder: PieceEncoder, column: pa.Array) -> pa.Array:
    found = [ids for texts in text_batches(column) for ids in encoder.encode([t or "" for t in texts])]
    ends = np.cumsum([0, *map(len, found)])
    return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(np.concatenate(found)))


def _decoded(encoder: PieceEncoder, column: pa.Array) -> pa.Array:
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    ids, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *sizes]).tolist()
    return pa.array([encoder.decode(ids[a:b].tolist()) for a, b in itertools.pairwise(ends)], pa.string())


def encode(docs: DataFrame, model: PieceModel, text_col: str = "text", ids_col: str = "piece_ids",
           decoded_col: str | None = None) -> DataFrame:
    """Adds the piece ids of every text, without begin and end marks; a null text has no ids.

    With ``decoded_col``, the text that the ids decode to is added as well, in
    the same pass. Columns of the input named like the added ones are replaced.
    """
    added = {ids_col: (_encoded, "array<int>")}
    return _converted(docs, model, text_col, added | ({decoded_col: (_decoded, "string")} if decoded_col else {}))


def decode(docs: DataFrame, model: PieceModel, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """Adds the text of every list of piece ids; null ids give an empty text.

    A column of the input named ``text_col`` is replaced.
    """
    return _converted(docs, model, ids_col, {text_col: (_decoded, "string")})


def document_pieces_job(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives the text back.

    The model defaults to ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    model = load_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    coded = encode(docs, model, decoded_col="decoded")
    same = F.coalesce("text", F.lit("")) == F.col("decoded")
    return coded.select("doc_id", F.size("piece_ids").alias("n_pieces"), same.alias("round_trip"), "piece_ids")
