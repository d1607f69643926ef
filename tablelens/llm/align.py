"""Align the tokens of two tokenizers by the bytes of the text they cover.

Both tokenizers cut a text at some byte offsets. Where both cut, a group ends:
its tokens on either side cover the same bytes. Within a group, two tokens are
linked if they share a byte. How often an id pair is linked, over all
documents, tells which tokens of the two vocabularies stand for each other.

Each document's distinct pairs are stored once. Counts of pairs that many
documents share are sent to every task: there can only be so many of them,
whatever the corpus holds. The others are rare, so joining
them by shuffle gathers no large part of the documents in one task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.words import chunks, lists
from tablelens.workspace import cut_lineage

# Most id pairs whose counts are sent to every task.
COMMON_PAIRS = 200_000
# Text that a task aligns at once.
_TEXT_BYTES = 500_000
# How byte-level tokenizers usually cut a text into words: the setting, and the pattern that it stands for.
_WORDS = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_ALIGNED = "doc_id long, row long, n_a long, n_b long, n_groups long, groups string, a array<int>, b array<int>, times array<int>"
_COLUMNS = ["doc_id", "row", "n_a", "n_b", "n_groups", "groups", "a", "b", "times"]


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(other)}


class ByteLevel:
    """A byte-level tokenizer, which gets a space before each text."""

    def __init__(self, stored: str):
        settings, alphabet = json.loads(stored), byte_level_alphabet()
        special = {token["content"] for token in settings["added_tokens"]}
        ranks = {bytes(map(alphabet.__getitem__, token)): i for token, i in settings["model"]["vocab"].items() if token not in special}
        merged = [token if isinstance(token, str) else " ".join(token) for token in settings["model"]["merges"]]
        if settings["pre_tokenizer"] != _WORDS or sorted(ranks, key=ranks.get)[256:] != [bytes(map(alphabet.__getitem__, token.replace(" ", ""))) for token in merged]:
            raise ValueError("only byte-level tokenizers with the usual words, and ids in the order of merges, are supported")
        self.tokenizer = tiktoken.Encoding("byte-level", pat_str=_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.surfaces = [b""] * (max(ranks.values()) + 1)
        for surface, i in ranks.items():
            self.surfaces[i] = surface

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.tokenizer.encode_ordinary(f" {text}") for text in texts]


class Pieces:
    """A SentencePiece tokenizer that puts a space before each text by itself."""

    def __init__(self, stored: bytes):
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=stored)
        pieces = map(self.tokenizer.id_to_piece, range(self.tokenizer.get_piece_size()))
        self.surfaces = [bytes([int(piece[3:5], 16)]) if self.tokenizer.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.tokenizer.encode(texts, num_threads=1)


def shared_ends(a_ends: list[int], b_ends: list[int]) -> tuple[list[int], list[int]]:
    """Indexes of the tokens of either side that end where one of the other side does."""
    a_index, b_index = dict(zip(a_ends, count())), dict(zip(b_ends, count()))
    shared = sorted(a_index.keys() & b_index.keys())
    return list(map(a_index.__getitem__, shared)), list(map(b_index.__getitem__, shared))


class Aligner:
    """Aligns many texts together, one after the other in flat arrays."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.sides = ByteLevel(byte_level), Pieces(pieces)
        self.sizes = [np.array(list(map(len, side.surfaces)), np.int64) for side in self.sides]
        ids = range(max(map(len, self.sizes)))
        self.written = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in ids])

    def tokens(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids on both sides; none for texts that are empty or not kept byte by byte, as byte-level tokens always do."""
        texts = [text or "" for text in texts]
        a, b = (side.encode(texts) for side in self.sides)
        for i, text in enumerate(texts):
            if not text or b"".join(map(self.sides[1].surfaces.__getitem__, b[i])) != f" {text}".encode():
                a[i], b[i] = [], []
        return a, b

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """Columns `n_a` to `times` of `align` for these texts."""
        found = self.tokens(texts)
        n_a, n_b = (np.fromiter(map(len, side), np.int64, len(texts)) for side in found)
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in found)
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        a_cut, b_cut, n_groups = self.cut(a_ends, b_ends, n_a, n_b)
        text_ends = np.append(0, a_ends)[np.cumsum(n_a)]
        # Every stretch between two ends lies in one token of each side; both are in the same group.
        ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        starts = np.append(0, ends[np.diff(ends, prepend=0) > 0])[:-1]
        at_a, at_b = (np.searchsorted(ends, starts, "right") for ends in (a_ends, b_ends))
        text = np.searchsorted(text_ends, starts, "right")
        pairs, times = np.unique((text * len(self.sizes[0]) + a[at_a]) * len(self.sizes[1]) + b[at_b], return_counts=True)
        owner, pair = np.divmod(pairs, len(self.sizes[0]) * len(self.sizes[1]))
        n_pairs = np.bincount(owner, minlength=len(texts))
        linked = [lists(column, n_pairs, pa.int32()) for column in (*np.divmod(pair, len(self.sizes[1])), times)]
        return [pa.array(n_a), pa.array(n_b), pa.array(n_groups), self.write(a, b, a_cut, b_cut, n_a + n_b, n_b), *linked]

    def cut(self, a_ends: np.ndarray, b_ends: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many tokens of either side come before the end of each group, and the number of groups of each text."""
        a_cut, b_cut, n_groups, i, j = [], [], [], 0, 0
        for a_size, b_size in zip(n_a.tolist(), n_b.tolist()):
            a_last, b_last = shared_ends(a_ends[i : i + a_size].tolist(), b_ends[j : j + b_size].tolist())
            a_cut.append(np.array(a_last, np.int64) + i + 1)
            b_cut.append(np.array(b_last, np.int64) + j + 1)
            n_groups.append(len(a_last))
            i, j = i + a_size, j + b_size
        return np.concatenate(a_cut), np.concatenate(b_cut), np.array(n_groups)

    def write(self, a: np.ndarray, b: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray, sizes: np.ndarray, n_b: np.ndarray) -> pa.Array:
        """Each text's groups as `a1,a2|b1;a3|b2,b3`."""
        kinds = len(self.written) // 4
        a_mark, b_mark = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_mark[a_cut - 1], b_mark[b_cut - 1] = 1, 2
        b_mark[np.cumsum(n_b)[n_b > 0] - 1] = 3
        a_group, b_group = np.searchsorted(a_cut, np.arange(len(a)), "right"), np.searchsorted(b_cut, np.arange(len(b)), "right")
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, b_cut)[a_group]] = a + kinds * a_mark
        order[np.arange(len(b)) + a_cut[b_group]] = b + kinds * b_mark
        offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), self.written.take(pa.array(order))), "")


def align(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the tokens of every `text` by the tokenizers stored in the files `byte_level` and `pieces`.

    Returns one row per document: `doc_id`, a number `row` of its own, counts
    `n_a`, `n_b` and `n_groups`, `groups` written as `a1,a2|b1;a3|b2,b3`, and its
    distinct linked id pairs as arrays `a`, `b` and `times`. Null and empty
    texts have no tokens, nor have texts that one of the tokenizers does not
    keep byte by byte. The caller's process reads the two files.
    """
    with open(byte_level, encoding="utf-8") as first, open(pieces, "rb") as second:
        stored = documents.sparkSession.sparkContext.broadcast((first.read(), second.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner = aligner or Aligner(*stored.value)
            for part in chunks(batch, "text", _TEXT_BYTES):
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *aligner.align(part.column(2).to_pylist())], _COLUMNS)

    numbered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), "text")
    return numbered.mapInArrow(run, _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Number of documents that hold each id pair linked: `a`, `b`, `n`, and `best`, whether no pair of that `a` has more."""
    pairs = aligned.select(F.explode(F.arrays_zip("a", "b")).alias("pair")).select("pair.a", "pair.b")
    counts = cut_lineage(pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")), "pair-counts")
    return counts.join(counts.groupBy("a").agg(F.max("n").alias("most")), "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame, common: int = COMMON_PAIRS) -> DataFrame:
    """For each `row` with links, `n_links`, `n_best`, the links whose count is the highest of their `a`, and `count_sum`, the counts of all links.

    At most `common` pairs, the ones in most documents, are sent to all tasks.
    """
    linked = counts.agg(F.sum("n")).first()[0] or 0
    counts = cut_lineage(counts, "pair-scores")
    # Fewer than `common` pairs can each take a `common`-th of all entries.
    widely = F.col("n") * common > linked
    pairs = aligned.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("pair")).select("row", "pair.*")
    frequent = F.broadcast(counts.where(widely))
    sums = [F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum")]
    often = pairs.join(frequent, ["a", "b"]).groupBy("row").agg(*sums)
    seldom = pairs.join(frequent, ["a", "b"], "left_anti").join(counts.where(~widely), ["a", "b"]).groupBy("row").agg(*sums)
    return often.unionByName(seldom).groupBy("row").agg(*[F.sum(name).alias(name) for name in ("n_links", "n_best", "count_sum")])


def with_scores(aligned: DataFrame) -> DataFrame:
    """Rows of `align`, whatever else they hold, with the scores of their links instead of these.

    Adds `n_links`, `n_best` and `count_sum` (see `score_links`), zero for rows
    without tokens. Every row counts as one document, also where ids are null or repeated.
    """
    aligned = cut_lineage(aligned, "aligned")
    scores = score_links(aligned, pair_counts(aligned))
    counted = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_links", "n_best", "count_sum")]
    rest = [name for name in aligned.columns if name not in ("row", "a", "b", "times")]
    return aligned.select("row", *rest).join(scores, "row", "left").select(*rest, *counted)
