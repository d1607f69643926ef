"""Encode text into the pieces of a byte-pair SentencePiece model, and back.

Texts are cut into segments that no piece can cross, and each distinct
segment of a chunk is encoded once. All segments are merged together in
flat numpy arrays: every round finds each segment's best pair, merges it,
and closes the gaps, until no segment has a pair left that the model knows.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.names import quote
from tablelens.llm import words as W
from tablelens.llm.columns import map_columns, with_column

_SPACE = "▁"
_NORMAL, _BYTE = 1, 6
_NO_RANK = np.iinfo(np.int64).max


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of the fields of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at : at + size]
            at += size


class PieceModel:
    """Pieces, scores and merges of a stored model.

    Supported are byte-pair models with byte fallback that leave text as it
    is, but for one space put before it; others raise ValueError.
    """

    def __init__(self, stored: bytes):
        self.stored, self.known = stored, Known()
        pieces, trainer, normalizer = [], {}, {}
        for number, value in _fields(stored):
            if number == 1:
                piece = dict(_fields(value))
                pieces.append((piece[1].decode(), struct.unpack("<f", piece[2])[0], piece.get(3, _NORMAL)))
            elif number in (2, 3):
                (trainer if number == 2 else normalizer).update(_fields(value))
        if trainer.get(3) != 2 or not trainer.get(35) or normalizer.get(2) or not normalizer.get(3, 1) or normalizer.get(4, 1) or trainer.get(24):
            raise ValueError("only byte-pair models with byte fallback and unchanged text are supported")
        self.pieces = pieces
        self.unknown = len(pieces)
        normal = {text: i for i, (text, _, kind) in enumerate(pieces) if kind == _NORMAL}
        if any(_SPACE in text.lstrip(_SPACE) for text in normal):
            raise ValueError("pieces with a space inside are not supported")
        self.bytes = np.array([i for i, (_, _, kind) in enumerate(pieces) if kind == _BYTE])
        self.symbol = np.full(0x110000, self.unknown, np.int32)
        single = [(ord(text), i) for text, i in normal.items() if len(text) == 1]
        self.symbol[[c for c, _ in single]] = [i for _, i in single]
        used = {c for text in normal for c in text}
        self.alone = [c for c in "\t\n\r" if c not in used]
        ranks = np.unique([-score for _, score, _ in pieces], return_inverse=True)[1]
        merges = [(normal[text[:k]], normal[text[k:]], i) for text, i in normal.items() for k in range(1, len(text)) if text[:k] in normal and text[k:] in normal]
        left, right, made = np.array(merges, np.int64).reshape(-1, 3).T
        order = np.argsort(left * (self.unknown + 1) + right)
        self.pairs = np.append((left * (self.unknown + 1) + right)[order], _NO_RANK)
        self.made = np.append(made[order], 0)
        self.rank = np.append(ranks[made[order]], _NO_RANK)

    def __reduce__(self):
        return PieceModel, (self.stored,)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Number of the merge of each pair, or of the last, empty one."""
        pairs = left.astype(np.int64) * (self.unknown + 1) + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, at, len(self.pairs) - 1)

    @cached_property
    def surfaces(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes that each piece stands for, all in one array, and where each piece starts."""
        texts = [bytes([i]) for i in range(len(self.bytes))]
        of_byte = dict(zip(self.bytes.tolist(), texts))
        own = [of_byte.get(i, b"") if kind != _NORMAL else text.replace(_SPACE, " ").encode() for i, (text, _, kind) in enumerate(self.pieces)]
        return np.frombuffer(b"".join(own), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in own])])


class Known:
    """Ids of segments that a task met before, by fingerprint; starts anew when it holds LIMIT bytes."""

    LIMIT = 16_000_000

    def __init__(self):
        self.prints, self.starts, self.counts, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def places(self, prints: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.prints, prints)

    def has(self, prints: np.ndarray) -> np.ndarray:
        if sum(held.nbytes for held in (self.prints, self.starts, self.counts, self.ids)) > self.LIMIT:
            self.__init__()
        if not len(self.prints):
            return np.zeros(len(prints), bool)
        return self.prints[self.places(prints).clip(max=len(self.prints) - 1)] == prints

    def add(self, prints: np.ndarray, new: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        at = self.places(prints[new])
        self.prints = np.insert(self.prints, at, prints[new])
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, at, counts)
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])


def merge_segments(model: PieceModel, characters: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of segments given as code points and the position where each starts; also the number of ids of each."""
    total = len(first)
    segment = np.repeat(np.arange(total), np.diff(np.append(first, len(characters))))
    symbol, origin = model.symbol[characters], np.arange(len(characters))
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbol):
        merge = np.append(model.look_up(symbol[:-1], symbol[1:]), len(model.rank) - 1)
        merge[:-1][segment[1:] != segment[:-1]] = len(model.rank) - 1
        rank = model.rank[merge]
        starts = np.flatnonzero(np.diff(segment, prepend=-1))
        best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(segment))))
        finished = best == _NO_RANK
        done.append((origin[finished], symbol[finished]))
        at = np.flatnonzero((rank == best) & ~finished)
        at = _settled(model, symbol, segment, merge, rank, at)
        symbol[at] = model.made[merge[at]]
        keep = ~finished
        keep[at + 1] = False
        symbol, segment, origin = symbol[keep], segment[keep], origin[keep]
    origin, symbol = np.concatenate([o for o, _ in done] or [[]]).astype(np.int64), np.concatenate([s for _, s in done] or [[]]).astype(np.int64)
    order = np.argsort(origin)
    return _with_bytes(model, characters, first, origin[order], symbol[order])


def _settled(model: PieceModel, symbol: np.ndarray, segment: np.ndarray, merge: np.ndarray, rank: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Those of the equally ranked pairs `at` that can merge in one round.

    Pairs merge from left to right and cannot overlap. Merging several at
    once is right unless a pair that a merge creates would come before the
    rest; segments where that could happen merge their leftmost pair only.
    """
    if not len(at):
        return at
    chain = np.cumsum(np.diff(at, prepend=-2) != 1)
    place = np.arange(len(at)) - np.searchsorted(chain, chain)
    at = at[place % 2 == 0]
    owner = segment[at]
    leftmost = np.diff(owner, prepend=-1) != 0
    several = np.bincount(owner)[owner] > 1
    if several.any():
        some = at[several]
        made, own = model.made[merge[some]], rank[some]
        merged = symbol.copy()
        merged[at] = model.made[merge[at]]
        after, before = np.minimum(some + 2, len(symbol) - 1), np.maximum(some - 1, 0)
        whole = np.maximum(some - 2, 0)
        risky = np.zeros(len(some), bool)
        for left, right in ((made, symbol[after]), (made, merged[after]), (symbol[before], made), (merged[whole], made)):
            risky |= model.rank[model.look_up(left, right)] <= own
        unsafe = np.zeros(int(owner[-1]) + 1, bool)
        unsafe[segment[some[risky]]] = True
        at = at[leftmost | ~unsafe[owner]]
    return at


def _with_bytes(model: PieceModel, characters: np.ndarray, first: np.ndarray, origin: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters without a piece by the pieces of their UTF-8 bytes."""
    code = characters[origin]
    unknown = symbol == model.unknown
    size = np.where(unknown, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000), 1)
    ids = np.repeat(symbol, size)
    text = np.frombuffer(code[unknown].astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
    ids[np.repeat(unknown, size)] = model.bytes[text]
    owner = np.searchsorted(first, origin, "right") - 1
    return ids, np.bincount(owner, weights=size, minlength=len(first)).astype(np.int64)


def encode_column(model: PieceModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all rows one after the other, and the number of ids of each row."""
    data, row_bytes = W.text_bytes(pc.replace_substring(texts, _SPACE, " "))
    filled = np.flatnonzero(np.diff(row_bytes))
    data = np.insert(data, row_bytes[filled], 0x20)
    row_start = row_bytes[filled] + np.arange(len(filled))
    space = data == 0x20
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    lone = np.isin(data, [ord(c) for c in model.alone])
    begins |= lone
    begins[1:] |= lone[:-1]
    begins[row_start] = True
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    prints = W.span_prints(data, starts)
    distinct, sample, number = np.unique(prints, return_index=True, return_inverse=True)
    new = ~model.known.has(distinct)
    if new.any():
        sizes = np.diff(np.append(starts, len(data)))[sample[new]]
        own = data[W.spread(starts[sample[new]], sizes)]
        characters = np.frombuffer(own.tobytes().decode().encode("utf-32-le"), "<u4").astype(np.int64)
        characters[characters == 0x20] = ord(_SPACE)
        leading = np.concatenate([[0], np.cumsum((own & 0xC0) != 0x80)])
        model.known.add(distinct, new, *merge_segments(model, characters, leading[np.cumsum(sizes) - sizes]))
    place = model.known.places(distinct)[number]
    counts = model.known.counts[place]
    row_counts = np.zeros(len(texts), np.int64)
    row_counts[filled] = np.add.reduceat(counts, np.searchsorted(starts, row_start))
    return model.known.ids[W.spread(model.known.starts[place], counts)], row_counts


def decode_column(model: PieceModel, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Texts of rows of piece ids, without the space that encoding puts first."""
    surface, start = model.surfaces
    size = np.diff(start)[ids]
    text = surface[W.spread(start[ids], size)]
    ends = np.concatenate([[0], np.cumsum(size)])[np.cumsum(counts)]
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    filled = begins[ends > begins]
    dropped = filled[text[filled] == 0x20]
    keep = np.ones(len(text), bool)
    keep[dropped] = False
    offsets = np.concatenate([[0], np.cumsum(keep)])[np.append(begins, len(text))].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(offsets), pa.py_buffer(text[keep])).cast(pa.string())


def _model(documents: DataFrame, model_path: str) -> Broadcast:
    with open(model_path, "rb") as stored:
        return documents.sparkSession.sparkContext.broadcast(PieceModel(stored.read()))


def encode(documents: DataFrame, model_path: str, ids: str = "piece_ids", text: str = "text") -> DataFrame:
    """`documents` with a column `ids` of the piece ids of its texts.

    The ids are those of the sentencepiece library without begin or end ids
    and without sampling. Null and empty texts have no ids. The caller's
    process reads `model_path` and sends the model to the tasks. An existing
    column called like `ids` is replaced; all others stay, as does every row.
    """
    model = _model(documents, model_path)

    def encoded(column: pa.Array) -> Iterator[pa.Array]:
        for part in W.chunks(pa.RecordBatch.from_arrays([column], ["text"]), "text"):
            yield W.lists(*encode_column(model.value, part.column(0)), pa.int32())

    return with_column(documents, ids, text, "array<int>", encoded)


def _decoded(model: PieceModel, lists: pa.Array) -> Iterator[pa.Array]:
    for start in range(0, len(lists), 500):
        part = lists.slice(start, 500)
        yield decode_column(model, np.asarray(part.flatten()), np.asarray(part.value_lengths().fill_null(0)).astype(np.int64))


def decode(documents: DataFrame, model_path: str, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """`documents` with a column `text` decoded from its piece ids; a null list gives an empty text."""
    model = _model(documents, model_path)

    return with_column(documents, text, ids, "string", lambda column: _decoded(model.value, column))


def round_trip(documents: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """`documents` with `piece_ids` as by `encode` and `decoded` as by `decode`, made in one pass.

    Existing columns of these names are replaced; all others stay, as does
    every row. Each task frees what it remembered about its texts at its end.
    """
    model = _model(documents, model_path)
    kept = [name for name in documents.columns if name not in ("piece_ids", "decoded")]
    given = documents.select(*[F.col(quote(name)) for name in kept], F.coalesce(F.col(quote(text)), F.lit("")).alias("decoded"))
    given = given.select("*", F.lit(None).cast("array<int>").alias("piece_ids"))

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.chunks(batch, f"c{len(kept)}"):
                ids = W.lists(*encode_column(model.value, part.column(len(kept))), pa.int32())
                decoded = pa.concat_arrays(list(_decoded(model.value, ids)))
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], decoded, ids], part.schema.names)
        model.value.known = Known()

    return map_columns(given, both)
