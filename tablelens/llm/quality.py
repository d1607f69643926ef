"""Select documents that resemble a trusted sample, by importance resampling.

Two generative models give the probability of a document's hashed n-grams:
one counts the documents labelled good, the other the whole corpus. The
logarithm of their ratio is a document's importance. Adding Gumbel noise to
it and keeping the highest k draws k documents without replacement, each in
proportion to its importance.

N-grams are runs of three bytes within the text, so that invented or rare
words still count by their spelling, and one mark for each word that
repeats the word before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm import words as W
from tablelens.llm.columns import with_column
from tablelens.workspace import cut_lineage

BUCKETS = 2**16
_PRIOR = 20


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the rows and the row of each."""
    data, row_bytes = W.text_bytes(texts)
    wide = data.astype(np.uint32)
    code = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(0x9E3779B1) >> np.uint32(16) if len(data) > 2 else np.zeros(0, np.uint32)
    row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(row_bytes))
    inside = row[:-2] == row[2:] if len(data) > 2 else np.zeros(0, bool)
    read = W.read_words(texts, W.BETWEEN_WORDS)
    word_row = read.row_of
    again = np.flatnonzero((read.prints[1:] == read.prints[:-1]) & (word_row[1:] == word_row[:-1])) + 1
    return np.append(code[inside], np.zeros(len(again), np.uint32)), np.append(row[:-2][inside], word_row[again])


def _counts(documents: DataFrame, stratum: Column) -> DataFrame:
    """How often each bucket occurs in the texts of each stratum; tasks add up their counts first."""

    def rows(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(total[used])], ["stratum", "bucket", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in W.chunks(batch, "text"):
                buckets, row = _grams(part.column(1))
                names, own = np.unique(np.asarray(part.column(0)).astype(str), return_inverse=True)
                for i, name in enumerate(names.tolist()):
                    totals[name] = totals.get(name, 0) + np.bincount(buckets[own[row] == i], minlength=BUCKETS)
                if len(totals) > 20:
                    yield from rows(totals)
                    totals = {}
        yield from rows(totals)

    texts = documents.select(F.coalesce(stratum.cast("string"), F.lit("")).alias("stratum"), "text")
    return texts.mapInArrow(count, "stratum string, bucket int, n long").groupBy("stratum", "bucket").agg(F.sum("n").alias("n"))


def log_ratios(good: DataFrame, documents: DataFrame, stratum: Column) -> np.ndarray:
    """Per bucket, the logarithm of how much more frequent it is in good documents than in all.

    Good documents are weighted so that each stratum has the same share of
    them as of the corpus; strata without good documents are left out of
    both. Counts are drawn towards the corpus, so buckets too rare in the
    sample to judge stay near zero.
    """
    own, every = cut_lineage(_counts(good, stratum), "good-counts"), cut_lineage(_counts(documents, stratum), "all-counts")
    shares = own.groupBy("stratum").agg(F.sum("n").alias("own")).join(every.groupBy("stratum").agg(F.sum("n").alias("every")), "stratum")
    shares = shares.select("stratum", (F.col("every") / F.col("own")).alias("weight"), "own", "every")
    size = shares.agg(F.sum("own"), F.sum("every")).first()
    sampled = (size[0] or 0) / (size[1] or 1)
    found = own.join(shares, "stratum").groupBy("bucket").agg(F.sum(own["n"] * F.col("weight")).alias("good"))
    among = every.join(shares.select("stratum"), "stratum").groupBy("bucket").agg(F.sum("n").alias("all"))
    ratios = np.zeros(BUCKETS)
    for row in among.join(found, "bucket", "left").collect():  # one row per bucket
        ratios[row["bucket"]] = np.log(((row["good"] or 0) * sampled + _PRIOR) / (row["all"] * sampled + _PRIOR))
    return ratios


def good_sample(documents: DataFrame, labels: DataFrame, good: Column, rows: int = 20_000, doc_id: str = "doc_id") -> DataFrame:
    """At most `rows` of the documents whose labels meet `good`, chosen by a hash of their id."""
    chosen = labels.where(good).select(doc_id).distinct().orderBy(F.xxhash64(doc_id), doc_id).limit(rows)
    return documents.join(F.broadcast(chosen), doc_id, "left_semi")


def importance(documents: DataFrame, good: DataFrame, stratum: Column, name: str = "log_ratio") -> DataFrame:
    """`documents` with the logarithm of their importance; texts without n-grams have 0."""
    weights = documents.sparkSession.sparkContext.broadcast(log_ratios(good, documents, stratum))

    def score(column: pa.Array) -> Iterator[pa.Array]:
        for part in W.chunks(pa.RecordBatch.from_arrays([column], ["text"]), "text"):
            buckets, row = _grams(part.column(0))
            yield pa.array(np.bincount(row, weights=weights.value[buckets], minlength=len(part)), pa.float64())

    return with_column(documents, name, "text", "double", score)


def _kth_largest(keys: DataFrame, k: int) -> float | None:
    """The k-th largest value of the column `key`, or None if there are fewer.

    Values are counted in 1,000 equal ranges, then in the range that holds
    the k-th, until that range is a single value or few values are left.
    """
    low, high, rows = keys.agg(F.min("key"), F.max("key"), F.count("key")).first()
    if not 0 < k <= rows:
        return None
    while low < high and rows > 10_000:
        step = F.least(F.floor((F.col("key") - low) / ((high - low) / 1000)), F.lit(999))
        ranges = keys.where(F.col("key").between(low, high)).groupBy(step.alias("step")).agg(F.min("key"), F.max("key"), F.count("key"))
        for _, low, high, rows in sorted(map(tuple, ranges.collect()), reverse=True):
            if k <= rows:
                break
            k -= rows
    return keys.where(F.col("key").between(low, high)).orderBy(F.desc("key")).limit(min(k, 10_000)).agg(F.min("key")).first()[0]


def draw(scored: DataFrame, k: int | None = None, margin: float = 5.0, seed: int = 0, doc_id: str = "doc_id") -> DataFrame:
    """`k` rows drawn without replacement, each in proportion to exp(`log_ratio`).

    Without `k`, as many are drawn as are expected to resemble the good
    documents, when a row of importance exp(-margin) is as likely to do so as
    not. The noise depends on id, text and seed only: a repeated run draws the
    same rows, and equal rows are drawn or left together, which can exceed `k`.
    """
    spread = (F.pmod(F.xxhash64(doc_id, "text", F.lit(seed)), F.lit(2**40)) + 0.5) / float(2**40)
    key = F.col("log_ratio") - F.log(-F.log(spread))
    keys = cut_lineage(scored.select(key.alias("key"), "log_ratio"), "importance-keys")
    if k is None:
        k = round(keys.agg(F.sum(1 / (1 + F.exp(-F.col("log_ratio") - margin)))).first()[0] or 0)
    if k >= keys.count():
        return scored
    bar = _kth_largest(keys.select("key"), k)
    return scored.where(key >= bar) if bar is not None else scored.limit(0)


def resample(documents: DataFrame, good: DataFrame, stratum: Column | None = None, k: int | None = None, margin: float = 5.0, seed: int = 0, doc_id: str = "doc_id") -> DataFrame:
    """The `k` documents drawn by importance, with their `log_ratio`; see `draw` for the number drawn without `k`.

    `good` has the documents to resemble. `stratum`, such as a language, says
    what the choice must not depend on: its values keep their shares, and
    documents of a value without good examples stay near importance 0.

    Null and very short texts have importance 0. Without any good document
    all have 0, and without `k` all but about exp(-margin) of them are drawn.
    Columns stay as they are; one called `log_ratio` is replaced.
    """
    return draw(importance(documents, good, F.lit("") if stratum is None else stratum), k, margin, seed, doc_id)
