"""Find and remove benchmark passages in training documents.

Each task cuts its documents into shards of bounded size and builds an
FM-index over every shard: a suffix array, the last column it implies held
as a wavelet matrix, and every eighth suffix position. All benchmark
phrases then run through the index together, one word per step from their
last word to their first, and the matching rows are turned into places in
the documents through the sampled positions. Words that occur in no phrase
cannot be part of a match, so they only separate the indexed runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.names import quote
from tablelens.llm import words as W
from tablelens.workspace import cut_lineage

PHRASE_BYTES = 4_000_000
_GAP = 1


class ShardIndex:
    """FM-index of one sequence of symbols, each at least 1."""

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        text = np.append(symbols, 0)
        order = _suffix_order(text)
        self.last = text[order - 1]
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sampled = np.where(order % sample == 0, order, -1)
        self.levels = []
        column = self.last
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (column >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, len(column) - int(before[-1])))
            column = np.concatenate([column[ones == 0], column[ones == 1]])

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the last column before row `upto`."""
        start, end = np.zeros_like(upto), upto
        for bit, before, zeros in self.levels:
            one = ((symbol >> bit) & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, position) of every occurrence; one row per phrase, all of one width."""
        number = np.arange(len(phrases))
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for word in phrases.T[::-1]:
            symbol = word[number]
            low = self.below[symbol] + self.rank(symbol, low)
            high = self.below[symbol] + self.rank(symbol, high)
            found = low < high
            number, low, high = number[found], low[found], high[found]
        counts = high - low
        rows = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        return np.repeat(number, counts), self._positions(rows)

    def _positions(self, rows: np.ndarray) -> np.ndarray:
        """Step from each row towards the start of the text until a sampled position is met."""
        places = np.empty(len(rows), np.int64)
        waiting, steps = np.arange(len(rows)), 0
        while len(waiting):
            known = self.sampled[rows] >= 0
            places[waiting[known]] = self.sampled[rows[known]] + steps
            waiting, rows = waiting[~known], rows[~known]
            symbol = self.last[rows]
            rows = self.below[symbol] + self.rank(symbol, rows)
            steps += 1
        return places


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of `text` in sorted order, by doubling the compared length."""
    rank, span, size = text.astype(np.int64), 1, len(text)
    while True:
        ahead = np.zeros(size, np.int64)
        ahead[: max(0, size - span)] = rank[span:] + 1
        keys = rank * (max(size, int(rank.max())) + 2) + ahead
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if rank[order[-1]] == size - 1:
            return order
        span *= 2


class Phrases:
    """Distinct windows of the benchmark items by width, with the items each belongs to."""

    def __init__(self, items: pa.Table, window: int):
        read = W.read_words(items.column("text").combine_chunks(), W.LETTERS_DIGITS, lower=True)
        self.names = items.column("item").to_pylist()
        self.vocabulary = np.unique(read.prints)
        symbols = np.searchsorted(self.vocabulary, read.prints)
        counts, self.by_width = read.counts, {}
        for width in np.unique(np.minimum(counts[counts > 0], window)).tolist():
            at = W.whole_windows(read, width)
            row = read.row_of[at]
            fits = counts[row] >= window if width == window else counts[row] == width
            at, row = at[fits], row[fits]
            if len(at):
                _, first, number = np.unique(W.window_prints(read.prints, width)[at], return_index=True, return_inverse=True)
                pairs = np.unique(np.stack([number, row]), axis=1)
                phrases = symbols[at[first][:, None] + np.arange(width)]
                self.by_width[width] = phrases, np.searchsorted(pairs[0], np.arange(len(first) + 1)), pairs[1]

    def occurrences(self, read: W.Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(width, phrase number, first word) of every phrase occurrence in the documents of one shard."""
        if not len(self.vocabulary) or not len(read.prints):
            return
        symbols = np.searchsorted(self.vocabulary, read.prints).clip(max=len(self.vocabulary) - 1)
        known = self.vocabulary[symbols] == read.prints
        row = read.row_of
        for width, (phrases, _, _) in self.by_width.items():
            used = np.zeros(len(self.vocabulary), bool)
            used[phrases] = True
            at = np.flatnonzero(known & used[symbols])
            if not len(at):
                continue
            breaks = np.concatenate([[True], (np.diff(at) > 1) | (row[at[1:]] != row[at[:-1]])])
            run = np.cumsum(breaks) - 1
            long_enough = (np.bincount(run) >= width)[run]
            at, run = at[long_enough], run[long_enough]
            if not len(at):
                continue
            gaps = np.flatnonzero(np.diff(run)) + 1
            present, text = np.unique(symbols[at], return_inverse=True)
            place = np.insert(at, gaps, -1)
            index = ShardIndex(np.insert(text + _GAP + 1, gaps, _GAP))
            wanted = np.searchsorted(present, phrases).clip(max=len(present) - 1)
            possible = np.flatnonzero((present[wanted] == phrases).all(axis=1))
            number, found = index.find(wanted[possible] + _GAP + 1)
            yield width, possible[number], place[found]


def _scan(phrases: Phrases, column: pa.Array, covered: pa.Array, item_type: pa.DataType) -> list[pa.Array]:
    """Word count, hit words, their ranges in words and characters, and items of each document.

    `covered` holds word ranges hit by phrases of earlier passes; they stay hit.
    """
    read = W.read_words(column, W.LETTERS_DIGITS, lower=True)
    rows, row = len(column), read.row_of
    change = np.zeros(len(read.prints) + 1, np.int64)
    earlier, owner = covered.flatten(), np.repeat(np.arange(rows), np.diff(covered.offsets.to_numpy()))
    np.add.at(change, np.asarray(earlier.field("start")) + read.first[owner], 1)
    np.add.at(change, np.asarray(earlier.field("end")) + read.first[owner], -1)
    item_rows, items = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for width, number, at in phrases.occurrences(read):
        np.add.at(change, at, 1)
        np.add.at(change, at + width, -1)
        _, first, owners = phrases.by_width[width]
        pair = np.unique(np.stack([row[at], number]), axis=1)
        counts = first[pair[1] + 1] - first[pair[1]]
        items.append(owners[np.arange(counts.sum()) + np.repeat(first[pair[1]] - np.cumsum(counts) + counts, counts)])
        item_rows.append(np.repeat(pair[0], counts))
    pairs = np.unique(np.stack([np.concatenate(item_rows), np.concatenate(items)]), axis=1)
    names = pa.array(phrases.names, item_type).take(pa.array(pairs[1]))

    at = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    edge = np.ones(len(at) + 1, bool)
    edge[1:-1] = (np.diff(at) > 1) | (row[at[1:]] != row[at[:-1]])
    first, last = at[edge[:-1]], at[edge[1:]]
    owner = row[first]
    characters = W.code_points(read)
    origin = characters[read.row_bytes[owner]]
    in_words = first - read.first[owner], last + 1 - read.first[owner]
    in_text = characters[read.starts[first]] - origin, characters[read.ends[last]] - origin
    return [
        pa.array(read.counts, pa.int64()),
        pa.array(np.bincount(row[at], minlength=rows), pa.int64()),
        _per_row(owner, _ranges(*in_words), rows),
        _per_row(owner, _ranges(*in_text), rows),
        _per_row(pairs[0], names, rows),
    ]


def _ranges(start: np.ndarray, end: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["start", "end"])


def _per_row(row: np.ndarray, values: pa.Array, rows: int) -> pa.Array:
    """Lists of the values of each row; `row` is sorted."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)), values)


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 10, doc_id: str = "doc_id", item_id: str = "item_id") -> DataFrame:
    """Benchmark passages in each document.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. A phrase is `window` consecutive words of an item, or a whole
    shorter item. Returns one row per document: its id, `n_words`, `n_hit`
    (words inside any phrase occurrence), `spans` (merged character ranges
    of those words, end exclusive) and `items` (ids of the items with an
    occurring phrase, each once).

    A null or wordless text has no words and no hits; a null or wordless
    item matches nothing; items with equal ids count as one. Repeated
    documents each get a row. Other columns of either table are ignored.

    Distinct item texts are sent to every task, at most PHRASE_BYTES in one
    pass over the documents, or one longer text; a larger benchmark takes
    more passes. Item ids stay on Spark and are joined to the texts found.
    """
    hits = _hits(documents.select(F.col(doc_id).alias("doc"), "text"), benchmark.select("text"), window)
    hits = cut_lineage(hits.withColumn("row", F.monotonically_increasing_id()), "leaks")
    # In a struct, since sets leave out null ids.
    items = benchmark.select(F.xxhash64("text").alias("key"), F.struct(F.col(item_id).alias("id")).alias("item")).distinct()
    found = hits.select("row", F.explode("items").alias("key")).join(cut_lineage(items, "benchmark-items"), "key")
    named = hits.join(found.groupBy("row").agg(F.collect_set("item").alias("found")), "row", "left")
    none = F.array().cast(f"array<{benchmark.select(item_id).schema[0].dataType.simpleString()}>")
    return named.select(F.col("doc").alias(doc_id), "n_words", "n_hit", "spans", F.coalesce("found.id", none).alias("items"))


def _hits(documents: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """`doc`, `n_words`, `n_hit` and `spans` of each document, and as `items` the hashes of the benchmark texts found."""
    texts = cut_lineage(texts.where("text IS NOT NULL").distinct().select(F.xxhash64("text").alias("item"), "text"), "benchmark-texts")
    id_type = documents.schema["doc"].dataType.simpleString()
    ranges, item_list = "array<struct<start:long,end:long>>", "array<long>"
    schema = f"doc {id_type}, text string, ranges {ranges}, items {item_list}, n_words long, n_hit long, spans {ranges}, found {item_list}"
    result = documents.select("doc", "text", F.array().cast(ranges).alias("ranges"), F.array().cast(item_list).alias("items"))
    passes = _passes(texts)
    for number, chosen in enumerate(passes, 1):
        own = texts.where(chosen).toArrow()
        phrases = documents.sparkSession.sparkContext.broadcast(Phrases(own, window))
        scan = _scanner(phrases, own.schema.field("item").type, carry_text=number < len(passes))
        result = result.select("doc", "text", "ranges", "items").mapInArrow(scan, schema).withColumn("items", F.array_union("items", "found"))
    return result.select("doc", "n_words", "n_hit", "spans", "items")


def _passes(texts: DataFrame) -> list[Column]:
    """Conditions that deal the texts into passes of at most PHRASE_BYTES each; a longer text gets a pass of its own."""
    buckets = 1
    while True:
        bucket = F.pmod("item", F.lit(buckets))
        sizes = texts.groupBy(bucket.alias("bucket")).agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).orderBy("bucket").collect()
        if all(size <= PHRASE_BYTES or count == 1 for _, size, count in sizes):
            break
        buckets *= 8
    starts, held = [], PHRASE_BYTES + 1
    for place, size, _ in sizes:
        if held + size > PHRASE_BYTES:
            starts.append(place)
            held = 0
        held += size
    starts = starts or [0]
    return [(bucket >= start) & (bucket < end) for start, end in zip(starts, [*starts[1:], buckets])]


def _scanner(phrases: Broadcast, item_type: pa.DataType, carry_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["doc", "text", "ranges", "items", "n_words", "n_hit", "spans", "found"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in W.chunks(batch, "text"):
                doc, text, covered, items = shard.columns
                n_words, n_hit, ranges, spans, found = _scan(phrases.value, text, covered, item_type)
                text = text if carry_text else pa.nulls(len(text), text.type)
                yield pa.RecordBatch.from_arrays([doc, text, ranges, items, n_words, n_hit, spans, found], names)

    return scan


def remove_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 10, doc_id: str = "doc_id") -> DataFrame:
    """`documents` with every benchmark passage that `find_leaks` reports cut out of its text.

    Each removed range leaves one space. Documents without a passage, null
    texts and all other columns stay as they are, and so does every row.
    """
    leaks = _hits(documents.select(F.xxhash64(doc_id, "text").alias("doc"), "text"), benchmark.select("text"), window)
    cut = leaks.where("n_hit > 0").select("doc", "spans").dropDuplicates(["doc"])
    kept_from = F.transform(F.col("spans"), lambda s: s["end"])
    starts = F.concat(F.array(F.lit(0).cast("long")), kept_from)
    ends = F.concat(F.transform(F.col("spans"), lambda s: s["start"]), F.array(F.length("row.text").cast("long")))
    pieces = F.transform(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda s: F.col("row.text").substr((s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
    row = F.struct(*[F.col(quote(c)) for c in documents.columns])
    joined = documents.select(row.alias("row"), F.xxhash64(doc_id, "text").alias("doc")).join(cut, "doc", "left")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(F.array_join(pieces, " "))
    return joined.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in documents.columns])
