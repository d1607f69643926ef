"""Find and remove passages of many words that occur more than once in a corpus.

Fingerprinting every window of every document would shuffle one row per
word. A difference cover avoids that: among the positions modulo a period,
a few residues suffice for any two positions to reach such a residue by the
same small step. So two equal long windows always share a shorter window,
an anchor, that starts at a cover position in both documents. Only anchors
are counted over the corpus; the long windows are then fingerprinted and
counted only where an anchor inside them repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.llm import words as W

# Perfect difference sets: every residue modulo the period is a difference of two members in one way.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}


def cover_for(window: int) -> tuple[int, np.ndarray]:
    """Longest period that leaves anchors at least a third of the window, with its cover."""
    period = max(p for p in COVERS if p == 1 or window - p + 1 >= window / 3)
    return period, np.isin(np.arange(period), COVERS[period])


def removed_words(documents: DataFrame, window: int = 35, doc_id: str = "doc_id") -> DataFrame:
    """Per document, what remains after its repeated passages are removed.

    Words are runs of anything but ASCII white space, taken as they are. A
    word is removed if it lies in a window of `window` consecutive words
    whose sequence also starts at another place of the corpus, in the same
    document or another; all copies go, the first one too. Returns the id,
    `n_words`, `n_removed` and `kept`, the remaining words joined by one
    space.

    Null and empty texts have no words and an empty `kept`. Documents
    shorter than the window keep everything. Repeated rows are copies of
    each other, and each gets a row.
    """
    docs = documents.select(F.col(doc_id).alias("doc"), "text", F.xxhash64(doc_id, "text").alias("key"))
    anchors = _repeated(docs.select("key", "text").mapInArrow(_anchors(window), _ROWS)).groupBy("key").agg(F.collect_set("at").alias("anchors"))
    # Both joins take the same columns of the documents, so Spark shuffles the texts once.
    windows = docs.join(anchors, "key").select("key", "text", "anchors", "doc").mapInArrow(_windows(window), _ROWS)
    found = _repeated(windows).groupBy("key").agg(F.collect_set("at").alias("repeats"))
    id_type = docs.schema["doc"].dataType.simpleString()
    return (
        docs.join(found, "key", "left").select("doc", "text", "repeats")
        .mapInArrow(_remove(window), f"doc {id_type}, n_words long, n_removed long, kept string")
        .withColumnRenamed("doc", doc_id)
    )


_ROWS = "print long, key long, at int, several boolean, later boolean"


def _repeated(prints: DataFrame) -> DataFrame:
    """Places (`key`, `at`) whose fingerprint occurs more than once.

    What repeats within one chunk of a task is known to repeat. Only its
    first row there is shuffled, to tell other chunks, so a passage that a
    third of all documents share does not crowd one task.
    """
    first = prints.where("NOT later").withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("print")))
    return first.where("n > 1 OR several").select("key", "at").unionByName(prints.where("later").select("key", "at"))


def _rows(prints: np.ndarray, keys: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Fingerprints with their places, and whether each occurs several times here, and earlier here."""
    _, first, number, counts = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(prints), bool)
    later[first] = False
    return pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(keys), pa.array(at.astype(np.int32)), pa.array(counts[number] > 1), pa.array(later)], ["print", "key", "at", "several", "later"])


def _anchors(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    period, cover = cover_for(window)
    width = window - period + 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.chunks(batch, "text"):
                read = W.read_words(part.column(1), W.BETWEEN_WORDS)
                at = W.whole_windows(read, width)
                row = read.row_of[at]
                place = at - read.first[row]
                use = cover[place % period] & (read.counts[row] >= window)
                yield _rows(W.window_prints(read.prints, width)[at[use]], np.asarray(part.column(0))[row[use]], place[use])

    return anchors


def _windows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    period, _ = cover_for(window)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.chunks(batch, "text"):
                read = W.read_words(part.column(1), W.BETWEEN_WORDS)
                at = W.whole_windows(read, window)
                row = read.row_of[at]
                anchored = np.zeros(len(read.prints) + 1, np.int32)
                anchored[1 + _places(read, part.column(2))] = 1
                np.cumsum(anchored, out=anchored)
                use = anchored[at + period] > anchored[at]
                yield _rows(W.window_prints(read.prints, window)[at[use]], np.asarray(part.column(0))[row[use]], (at - read.first[row])[use])

    return windows


def _places(read: W.Words, lists: pa.Array) -> np.ndarray:
    """Word positions in the chunk of per-row position lists; null is an empty list."""
    counts = np.asarray(lists.value_lengths().fill_null(0))
    return np.asarray(lists.flatten()) + np.repeat(read.first[:-1], counts)


def _remove(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.chunks(batch, "text"):
                read = W.read_words(part.column(1), W.BETWEEN_WORDS)
                at = _places(read, part.column(2)).astype(np.int64)
                change = np.zeros(len(read.prints) + 1, np.int64)
                change[at] += 1
                np.add.at(change, at + window, -1)
                keep = np.cumsum(change[:-1]) == 0
                kept = W.joined(read, keep)
                removed = read.counts - np.bincount(read.row_of[keep], minlength=len(part))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(read.counts, pa.int64()), pa.array(removed, pa.int64()), kept], ["doc", "n_words", "n_removed", "kept"])

    return remove
