"""Link documents whose sets of word shingles overlap almost entirely.

Each shingle is XORed into one of the blocks of its document's sketch. A
shingle that only one of two documents has changes one block, so the number
of differing blocks never exceeds the symmetric difference of the sets, and
the similarity sought bounds that difference for documents of like size.
With more blocks than that bound, two linked documents must agree in some
block. Sketches are therefore joined on equal blocks, per band of sizes,
and every candidate is verified on the shingles themselves.

Large groups of near copies would give a quadratic number of pairs. So the
documents that share a block are first compared with one leader each and
follow it if they link; only then are documents that follow different
leaders and share a block compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm import words as W
from tablelens.llm.components import connected_components
from tablelens.workspace import cut_lineage

PARITY_BITS = 512
_PARITY = [f"p{i}" for i in range(PARITY_BITS // 64)]
# Parities of the sets in likely pairs: enough for those of long texts too, and far smaller than their shingles.
WIDE_BITS = 16_384
# Marks of shared keys that each task gets: 16 MB, however many keys there are.
KEY_MARKS = 2**27


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle fingerprints of every row and each row's first one; shorter rows have one shingle of all words."""
    read = W.read_words(texts, W.BETWEEN_WORDS, lower=True)
    prints, rows = [], []
    for size in range(1, width + 1):
        at = W.whole_windows(read, size)
        row = read.row_of[at]
        fits = read.counts[row] >= width if size == width else read.counts[row] == size
        prints.append(W.window_prints(read.prints, size)[at[fits]])
        rows.append(row[fits])
    prints, rows = np.concatenate(prints), np.concatenate(rows)
    order = np.lexsort((prints, rows))
    prints, rows = prints[order], rows[order]
    new = np.ones(len(prints), bool)
    new[1:] = (prints[1:] != prints[:-1]) | (rows[1:] != rows[:-1])
    return prints[new], np.searchsorted(rows[new], np.arange(len(texts) + 1))


def set_ids(prints: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One fingerprint per set, whatever the order of its members; 0 for an empty set."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(W.mix(prints), dtype=np.uint64)])
    return W.mix(total[first[1:]] - total[first[:-1]]).view(np.int64)


class Bands:
    """Overlapping size bands, and for each the number of blocks that makes linked documents agree in one."""

    def __init__(self, similarity: float):
        self.similarity = similarity
        self.ratio = similarity**-2
        top = math.ceil(math.log(2**31) / math.log(self.ratio))
        self.low = np.unique(np.ceil(self.ratio ** np.arange(top + 1)).astype(np.int64))
        self.differing = np.floor((1 - similarity) / (1 + similarity) * 2 * (np.append(self.low[1:], 2**31) - 1) + 1e-6).astype(np.int64)
        self.spare = -(-self.differing // 4)

    def of(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, band) for the band of each size, and for the next one where a linked document may lie in it."""
        own = np.searchsorted(self.low, sizes, "right") - 1
        rows = np.flatnonzero(sizes > 0)
        near = rows[sizes[rows] >= self.similarity * np.append(self.low, 2**31)[own[rows] + 1] - 1e-6]
        row, band = np.concatenate([rows, near]), np.concatenate([own[rows], own[near] + 1])
        used = self.differing[band] > 0
        return row[used], band[used]


def block_keys(prints: np.ndarray, first: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of the sketch blocks to join on.

    A band has some spare blocks more than needed, and each document leaves
    out as many of its sparsest ones: the fullest block on which two linked
    documents agree is then never left out by either.
    """
    sizes = np.diff(first)
    row, band = bands.of(sizes)
    blocks = bands.differing[band] + bands.spare[band] + 1
    start = np.concatenate([[0], np.cumsum(blocks)])
    entry = np.repeat(np.arange(len(row)), sizes[row])
    member = np.arange(len(entry)) + np.repeat(first[row] - np.cumsum(sizes[row]) + sizes[row], sizes[row])
    values = prints[member]
    block = start[entry] + ((values >> np.uint64(32)) * blocks[entry].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    filled = np.bincount(block, minlength=start[-1])
    sketch = np.zeros(start[-1], np.uint64)
    edges = np.flatnonzero(np.diff(block, prepend=-1))
    if len(edges):
        sketch[block[edges]] = np.bitwise_xor.reduceat(W.mix(values), edges)
    owner = np.repeat(np.arange(len(row)), blocks)
    place = np.arange(len(owner)) - start[owner]
    by_fill = np.lexsort((place, filled, owner))
    keep = by_fill[place >= bands.spare[band][owner]]
    salt = W.mix((band[owner[keep]] * 2**32 + place[keep]).astype(np.uint64))
    return row[owner[keep]], W.mix(sketch[keep] ^ salt).view(np.int64)


def _mapper(make: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.chunks(batch, "text"):
                yield make(part)

    return run


def _parities(prints: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set, which of its PARITY_BITS classes of fingerprints have an odd number of members, as 64-bit columns."""
    rows = len(first) - 1
    bit = np.repeat(np.arange(rows), np.diff(first)) * PARITY_BITS + (prints % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = (np.bincount(bit, minlength=rows * PARITY_BITS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64).reshape(rows, -1).T


def _profiles(width: int) -> Callable:
    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        prints, first = shingle_sets(part.column(2), width)
        columns = [part.column(0), part.column(1), pa.array(np.diff(first)), pa.array(set_ids(prints, first)), *(pa.array(p) for p in _parities(prints, first))]
        return pa.RecordBatch.from_arrays(columns, ["doc", "row", "n", "set", *_PARITY])

    return _mapper(make)


def _key_marks(keys: DataFrame) -> Broadcast:
    """A fixed number of marks, KEY_MARKS, among which each of the keys has set its own."""
    place = F.col("key").bitwiseAND(KEY_MARKS - 1)
    words = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("marks")).toArrow()
    marks = np.zeros(KEY_MARKS // 64, np.int64)
    marks[words.column("word").to_numpy()] = words.column("marks").to_numpy()
    return keys.sparkSession.sparkContext.broadcast(marks)


def _blocks(width: int, bands: Bands, marks: Broadcast | None = None) -> Callable:
    """Keys of all blocks, or of those whose mark is set: all keys that are shared, and few others."""

    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        prints, first = shingle_sets(part.column(0), width)
        row, keys = block_keys(prints, first, bands)
        if marks is not None:
            marked = marks.value[(keys & (KEY_MARKS - 1)) >> 6] >> (keys & 63) & 1 == 1
            row, keys = row[marked], keys[marked]
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(set_ids(prints, first)[row])], ["key", "set"])

    return _mapper(make)


def _members(width: int) -> Callable:
    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        prints, first = shingle_sets(part.column(0), width)
        return pa.RecordBatch.from_arrays([pa.array(set_ids(prints, first)), W.lists(prints.view(np.int64), np.diff(first), pa.int64())], ["set", "shingles"])

    return _mapper(make)


def similar_groups(documents: DataFrame, width: int = 5, similarity: float = 0.8, doc_id: str = "doc_id") -> DataFrame:
    """Groups of documents connected by links of at least `similarity`.

    A document's set holds its distinct shingles of `width` words, A-Z in
    lower case, words being runs of anything but ASCII white space; fewer
    words make one shingle. Two documents link when the Jaccard similarity
    of their sets reaches `similarity`. Returns per document its id,
    `n_shingles`, and `component_id`, the smallest id in its group.

    Null, empty and blank texts have no shingles and link with nothing.
    Documents with equal sets always link, repeated rows among them. A null
    id takes part, but never names a group that has another id.
    """
    bands = Bands(similarity)
    docs = documents.select(F.col(doc_id).alias("doc"), F.xxhash64(doc_id, "text").alias("row"), "text")
    id_type = docs.schema["doc"].dataType.simpleString()
    parities = ", ".join(f"{p} long" for p in _PARITY)
    profiles = cut_lineage(docs.mapInArrow(_profiles(width), f"doc {id_type}, row long, n long, set long, {parities}"), "shingle-sets")
    sets = profiles.where("n > 0").groupBy("set").agg(F.count(F.lit(1)).alias("copies"), *(F.min(c).alias(c) for c in ("row", "n", *_PARITY)))

    blocks = docs.select("text").mapInArrow(_blocks(width, bands), "key long, set long")
    shared = blocks.groupBy("key").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low < high").select("key")
    shared = cut_lineage(shared, "shared-keys")
    # Most keys occur once. Tasks leave them out by the marks before anything is shuffled.
    blocks = docs.select("text").mapInArrow(_blocks(width, bands, _key_marks(shared)), "key long, set long")
    blocks = cut_lineage(blocks.join(shared, "key", "left_semi").distinct(), "shared-blocks")
    nodes = cut_lineage(sets.join(blocks.select("set").distinct(), "set", "left_semi"), "sets")

    led = cut_lineage(_verified(_led_pairs(blocks, nodes, similarity), docs, nodes, width, similarity), "links")
    nodes = cut_lineage(_follow(nodes, led), "sets")
    rest = _verified(_open_pairs(blocks, nodes, similarity), docs, nodes, width, similarity)
    merged = connected_components(led.unionByName(rest)).withColumnRenamed("node", "set")

    grouped = profiles.join(merged, "set", "left").withColumn("component", F.coalesce("component", "set"))
    smallest = grouped.where("n > 0").groupBy("component").agg(F.min("doc").alias("component_id"))
    named = grouped.join(smallest, (grouped["component"] == smallest["component"]) & (grouped["n"] > 0), "left")
    return named.select(F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc")).alias("component_id"))


def _led_pairs(blocks: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Each set (`a`) with the leader (`b`) of every block it shares, where sizes and parities allow a link.

    A block's leader is its most copied set, as near copies often derive from it.
    """
    placed = blocks.join(nodes.select("set", "copies"), "set")
    leaders = placed.groupBy("key").agg(F.max(F.struct("copies", "set")).alias("leader"))
    met = placed.join(leaders, "key").where("leader.set <> set").select(F.col("set").alias("a"), F.col("leader.set").alias("b")).distinct()
    known = nodes.select("set", "n", *_PARITY)
    a, b = known.alias("a"), known.alias("b")
    likely = met.alias("met").join(a, F.col("met.a") == F.col("a.set")).join(b, (F.col("met.b") == F.col("b.set")) & _may_link(similarity))
    return likely.select("met.a", "met.b")


def _follow(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Nodes with a `component`: the most copied leader they link to, or themselves; equal components are always connected."""
    leader = nodes.select(F.col("set").alias("b"), F.struct("copies", "set").alias("leader"))
    led = links.join(leader, "b").groupBy(F.col("a").alias("set")).agg(F.max("leader").alias("leader"))
    return nodes.join(led, "set", "left").withColumn("component", F.coalesce("leader.set", "set")).drop("leader")


def _open_pairs(blocks: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Every pair of sets of different components that share a block and whose sizes and parities allow a link."""
    placed = blocks.join(nodes.select("set", "component"), "set")
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    placed = placed.join(mixed, "key", "left_semi").join(nodes.select("set", "n", *_PARITY), "set")
    a, b = placed.alias("a"), placed.alias("b")
    meets = (F.col("a.key") == F.col("b.key")) & (F.col("a.set") < F.col("b.set")) & (F.col("a.component") != F.col("b.component"))
    return a.join(b, meets & _may_link(similarity)).select(F.col("a.set").alias("a"), F.col("b.set").alias("b")).distinct()


def _may_link(similarity: float) -> Column:
    """Whether the parities differ in no more bits than the sets of a linked pair can."""
    differing = sum((F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in _PARITY), F.lit(0))
    return differing <= (F.col("a.n") + F.col("b.n")) * ((1 - similarity) / (1 + similarity)) + 1e-6


def _wide_parities(width: int) -> Callable:
    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        prints, first = shingle_sets(part.column(0), width)
        sizes = np.diff(first)
        bit = (prints % np.uint64(WIDE_BITS)).astype(np.int64)
        odd = np.zeros((len(sizes), WIDE_BITS // 64), np.uint64)
        np.bitwise_xor.at(odd, (np.repeat(np.arange(len(sizes)), sizes), bit // 64), np.uint64(1) << (bit % 64).astype(np.uint64))
        wide = W.lists(odd.view(np.int64).ravel(), np.full(len(sizes), WIDE_BITS // 64), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(set_ids(prints, first)), pa.array(sizes), wide], ["set", "n", "wide"])

    return _mapper(make)


def _texts_of(pairs: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """One text for every set that occurs in a pair."""
    used = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    rows = cut_lineage(nodes.join(used, "set", "left_semi").select("row"), "compared-rows")
    return docs.join(rows, "row", "left_semi").select("text")


def _near(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, width: int, similarity: float) -> DataFrame:
    """The pairs whose wide parities differ in no more bits than the sets of a linked pair can."""
    parities = _texts_of(pairs, docs, nodes).mapInArrow(_wide_parities(width), "set long, n long, wide array<long>").dropDuplicates(["set"])
    parities = cut_lineage(parities, "wide-parities")
    own, other = (parities.select(F.col("set").alias(end), F.col("n").alias(f"{end}_n"), F.col("wide").alias(f"{end}_wide")) for end in ("a", "b"))
    differing = F.aggregate(F.zip_with("a_wide", "b_wide", lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda total, n: total + n)
    fits = differing <= (F.col("a_n") + F.col("b_n")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    return pairs.join(own, "a").join(other, "b").where(fits).select("a", "b")


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, width: int, similarity: float) -> DataFrame:
    """The pairs whose shingle sets reach the similarity; only texts that occur in a pair are read into shingles."""
    pairs = cut_lineage(_near(cut_lineage(pairs, "likely-pairs"), docs, nodes, width, similarity), "near-pairs")
    members = _texts_of(pairs, docs, nodes).mapInArrow(_members(width), "set long, shingles array<long>").dropDuplicates(["set"])
    own, other = members.select(F.col("set").alias("a"), F.col("shingles").alias("x")), members.select(F.col("set").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    met = pairs.join(own, "a").join(other, "b").select("a", "b", common.alias("common"), (F.size("x") + F.size("y") - common).alias("all"))
    return met.where(F.col("common") * 1000 >= F.col("all") * round(similarity * 1000)).select("a", "b")
