"""Exact search for the vectors with the largest inner products.

Vectors are compared in descending length. They are rotated so that the
first coordinates carry most of their weight; the inner product over those,
plus the product of the remaining lengths, bounds the full one by the
Cauchy-Schwarz inequality. Vectors whose bound stays below the best scores
so far are skipped, and when even the product of whole lengths does, the
search of a block ends. Scores that survive are computed on the original
coordinates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 8_000
QUERIES_PER_BLOCK = 4_000
_STEP = 1_000


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The `k` vectors with the largest inner product with each query, its own id left out.

    Both tables have an id and an array of whole numbers. Returns
    `query_id`, `rank` from 1, `vec_id` and `score`; equal scores rank by
    smaller id, and a query with fewer vectors gets them all. Rows with a
    null id or vector, or a null in it, take no part; a shorter vector counts
    as ending in zeros; repeated rows are vectors of their own. Scores are
    exact while every product of two lengths stays below 2^53.

    Queries and vectors are dealt into blocks of bounded size and every pair
    of blocks is one group, so memory per task is constant. The best rows of
    each pair of blocks are merged per query.
    """
    whole = F.expr(f"transform(`{vector}`, x -> cast(x as double))")
    usable = F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & ~F.exists(F.col(vector), lambda x: x.isNull())
    vectors = vectors.where(usable).select(F.col(vec_id).alias("id"), whole.alias("v"))
    queries = queries.where(usable).select(F.col(vec_id).alias("id"), whole.alias("v"))
    count, size = vectors.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    down = max(1, math.ceil(count / VECTORS_PER_BLOCK))
    across = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
    rotation = vectors.sparkSession.sparkContext.broadcast(_rotation(vectors, size or 0))

    every_row, every_column = F.sequence(F.lit(0), F.lit(down - 1)), F.sequence(F.lit(0), F.lit(across - 1))
    left = queries.select("id", "v", F.explode(every_row).alias("down"), F.pmod(F.xxhash64("id"), F.lit(across)).cast("int").alias("across"))
    right = vectors.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(down)).cast("int").alias("down"), F.explode(every_column).alias("across"))
    cells = left.groupBy("down", "across").cogroup(right.groupBy("down", "across"))
    best = cells.applyInArrow(_search(rotation, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Rows of equal length, shorter vectors filled with zeros."""
    column = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.asarray(column.value_lengths()).astype(np.int64)
    out = np.zeros((len(column), size))
    out[np.arange(size) < sizes[:, None]] = np.asarray(column.flatten())
    return out


def _rotation(vectors: DataFrame, size: int) -> np.ndarray:
    """Right singular vectors of the table, from the sum of outer products of its rows."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = _matrix(batch.column(0), size)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["place", "value"])

    sums = vectors.select("v").mapInArrow(products, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros(size * size)
    for row in sums.collect():
        total[row["place"]] = row["value"]
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1] if size else total.reshape(0, 0)


def _search(rotation, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        turn = rotation.value
        q, p = _matrix(queries["v"], len(turn)), _matrix(vectors["v"], len(turn))
        found = best_products(np.asarray(queries["id"]), q, np.asarray(vectors["id"]), p, turn, k)
        return pa.table([pa.array(c.astype(np.int64)) for c in found], ["query_id", "vec_id", "score"])

    return search


def best_products(q_ids: np.ndarray, q: np.ndarray, p_ids: np.ndarray, p: np.ndarray, turn: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of the `k` best vectors of each query."""
    length = np.linalg.norm(p, axis=1)
    order = np.argsort(-length, kind="stable")
    p, p_ids, length = p[order], p_ids[order], length[order]
    head = (len(turn) + 1) // 2
    q_turned, p_turned, q_length = q @ turn, p @ turn, np.linalg.norm(q, axis=1)
    q_rest, p_rest = np.linalg.norm(q_turned[:, head:], axis=1), np.linalg.norm(p_turned[:, head:], axis=1)
    bar = np.full(len(q), -np.inf)
    query, vector, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for start in range(0, len(p), _STEP):
        part = slice(start, start + _STEP)
        slack = 1e-9 * q_length * length[start] + 1e-6
        live = np.flatnonzero(q_length * length[start] + slack >= bar)
        if not len(live):
            break
        bound = q_turned[live, :head] @ p_turned[part, :head].T + np.outer(q_rest[live], p_rest[part])
        possible = (bound + slack[live, None] >= bar[live, None]) & (q_ids[live, None] != p_ids[None, part])
        if possible.mean() > 0.05:
            products = np.where(possible, q[live] @ p[part].T, -np.inf)
        else:
            products = np.full(possible.shape, -np.inf)
            a, b = np.nonzero(possible)
            products[a, b] = np.einsum("ij,ij->i", q[live[a]], p[start + b])
        if products.shape[1] > k:
            bar[live] = np.maximum(bar[live], np.partition(products, -k, axis=1)[:, -k])
        a, b = np.nonzero((products >= bar[live, None]) & possible)
        query, vector, score = np.append(query, live[a]), np.append(vector, start + b), np.append(score, products[a, b])
        order = np.lexsort((p_ids[vector], -score, query))
        query, vector, score = query[order], vector[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        query, vector, score = query[place < k], vector[place < k], score[place < k]
        full = np.flatnonzero(place[place < k] == k - 1)
        bar[query[full]] = np.maximum(bar[query[full]], score[full])
    return q_ids[query], p_ids[vector], score
