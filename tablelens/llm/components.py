"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.workspace import cut_lineage


EDGES_AT_ONCE = 1_000_000


def _stars(edges: pa.Table) -> pa.RecordBatch:
    """Edges that connect the same nodes as `edges` do: each node with the smallest it is connected to."""
    ends = [edges.column(c).to_numpy() for c in ("a", "b")]
    nodes, places = np.unique(np.concatenate(ends), return_inverse=True)
    a, b = places.reshape(2, -1)
    low, before = np.arange(len(nodes)), None
    while before is None or (low != before).any():
        before = low.copy()
        least = np.minimum(low[a], low[b])
        np.minimum.at(low, before[a], least)
        np.minimum.at(low, before[b], least)
        low = low[low]
    led = np.flatnonzero(low != np.arange(len(nodes)))
    kinds = edges.schema
    return pa.RecordBatch.from_arrays([pa.array(nodes[led], kinds.field("a").type), pa.array(nodes[low[led]], kinds.field("b").type)], ["a", "b"])


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= EDGES_AT_ONCE:
            yield _stars(pa.Table.from_batches(held))
            held, rows = [], 0
    if rows:
        yield _stars(pa.Table.from_batches(held))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has an edge.

    `edges` has two columns `a` and `b` of one ordered type; loops, nulls
    and repeated edges do no harm. Returns `node` and `component`.

    Every pass points the neighbours of a node at the smallest of them,
    first the larger neighbours, then the smaller ones, until each component
    is a star around its smallest node. Passes grow with the logarithm of
    the longest path; before each, tasks shorten the paths among the edges
    they hold, a bounded number at a time. Each pass is written to the
    shared folder, and only its row count and a checksum reach the driver.
    """
    edges = cut_lineage(edges.where("a <> b").select("a", "b"), "edges")
    before = None
    while True:
        edges = edges.mapInArrow(_contracted, edges.schema).distinct()
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        moved = larger.join(smallest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(moved.unionByName(smallest.withColumnRenamed("low", "b")).distinct(), "components")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
