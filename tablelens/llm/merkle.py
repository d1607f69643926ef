"""A hash tree over the rows of a dataset, and proofs that rows are unchanged.

Every row is a leaf, every tree (one per language, say) has a root, and these
form one more tree. Whoever knows the last root can check any row with the few
digests that its proof holds.

A parent is the digest of its children one after the other. While a task
holds a part of a tree, each parent keeps a copy of the hash state from before
every child. To see what root a changed row leads to, the state from before
its place goes on with the new digest and those to its right only.

Tasks hold parts of up to 1,024 nodes. They pass the top node of each part on
to the next level, so three levels cover a thousand million rows, and get back
the path from there to the root. No tree passes through one task or the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.operators.rows import number_rows
from tablelens.workspace import cut_lineage

PART = 1024
_ROWS = 5_000
_PATH = "array<struct<slot:int,run:array<string>>>"
_ABOVE = f"tree string, position long, subroot string, path {_PATH}"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields one after the other: bytes in UTF-8, `:` and the value, or `-` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Parent:
    """Children of one node, and the hash state from before each of them."""

    __slots__ = ("run", "states", "digest")

    def __init__(self, run: list[str]):
        self.run, self.states, state = run, [], sha256()
        for child in run:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def fold(self, slot: int, child: str) -> str:
        """The digest that this node would have with `child` at `slot`."""
        state = self.states[slot].copy()
        state.update(child.encode())
        for right in self.run[slot + 1 :]:
            state.update(right.encode())
        return state.hexdigest()

    def others(self, slot: int) -> list[str]:
        return self.run[:slot] + self.run[slot + 1 :]


class Shape(NamedTuple):
    """How many children a parent has, and how many levels of parents a part."""

    arity: int
    levels: int

    @property
    def part(self) -> int:
        return self.arity**self.levels


def _grow(nodes: list[str], size: int, shape: Shape) -> list[list[Parent]]:
    """Parents above `nodes`, level by level: up to the root, or to the part's top if the tree's `size` exceeds a part."""
    levels: list[list[Parent]] = []
    while len(levels) < shape.levels if size > shape.part else len(nodes) > 1:
        levels.append([Parent(nodes[i : i + shape.arity]) for i in range(0, len(nodes), shape.arity)])
        nodes = [parent.digest for parent in levels[-1]]
    return levels


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of each part, which has one `tree` and `part`, the first two columns."""
    held: list[tuple] = []
    for batch in batches:
        for row in zip(*[column.to_pylist() for column in batch.columns]):
            if held and held[0][:2] != row[:2]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _by_part(nodes: DataFrame, shape: Shape, work: Callable[[list[tuple]], Iterator[tuple]], schema: str, above: DataFrame | None = None) -> DataFrame:
    """What `work` makes of the rows of each part, in order of position; with `above`, the part's path comes first."""
    rows = nodes.withColumn("part", F.floor(F.col("position") / shape.part))
    if above is not None:
        rows = rows.unionByName(above.select("tree", F.col("position").alias("part"), F.lit(-1).alias("position"), F.col("subroot").alias("digest"), "path"), True)
    order = ["tree", "part", "position"]
    rows = rows.select(*order, "size", "digest", *[c for c in rows.columns if c not in (*order, "size", "digest")])
    kind = nodes.sparkSession.createDataFrame([], schema).schema
    names = kind.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, out = to_arrow_schema(kind), []

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], schema=arrow)

        for part in _parts(batches):
            out.extend(work(part))
            if len(out) >= _ROWS:
                yield packed()
                out.clear()
        yield packed()

    return rows.repartition("tree", "part").sortWithinPartitions(*order).mapInArrow(run, schema)


def _raise(nodes: DataFrame, shape: Shape) -> list[DataFrame]:
    """Nodes level by level (`tree`, `position`, `size`, `digest`), each the tops of the parts before, until all trees have one."""

    def top(part: list[tuple]) -> Iterator[tuple]:
        tree, place, _, size, _ = part[0]
        levels = _grow([row[4] for row in part], size, shape)
        yield tree, place, -(-size // shape.part), levels[-1][0].digest if levels else part[0][4]

    levels = [nodes]
    while len(levels) == 1 or not levels[-1].where("size > 1").isEmpty():
        open_trees = levels[-1] if len(levels) == 1 else levels[-1].where("size > 1")
        tops = _by_part(open_trees.select("tree", "position", "size", "digest"), shape, top, "tree string, position long, size long, digest string")
        levels.append(cut_lineage(tops, "tree-level"))
    return levels


def _paths(nodes: DataFrame, above: DataFrame, shape: Shape) -> DataFrame:
    """The path to the last root of every node, given those of the parts."""

    def placed(part: list[tuple]) -> Iterator[tuple]:
        (tree, _, _, _, subroot, path), nodes = part[0], part[1:]
        levels = _grow([row[4] for row in nodes], nodes[0][3], shape)
        for at, row in enumerate(nodes):
            own, i = [], at
            for level in levels:
                own.append({"slot": i % shape.arity, "run": level[i // shape.arity].run})
                i //= shape.arity
            yield tree, row[2], subroot, own + (path or [])

    return _by_part(nodes.select("tree", "position", "size", "digest"), shape, placed, _ABOVE, above)


def _lower(levels: list[DataFrame], roots: DataFrame, shape: Shape) -> DataFrame:
    """Paths of the nodes of the first level of parts; `roots` has those of each tree's root."""
    paths = None
    for level in reversed(levels[1:]):
        own = level.where("size = 1").select("tree", "position").join(roots, "tree").select("tree", "position", "subroot", "path")
        paths = cut_lineage(own if paths is None else own.unionByName(_paths(level.where("size > 1"), paths, shape)), "tree-paths")
    return paths


def _roots(levels: list[DataFrame]) -> DataFrame:
    found = levels[1].where("size = 1")
    for level in levels[2:]:
        found = found.unionByName(level.where("size = 1"))
    return found.select("tree", "digest")


def prove(leaves: DataFrame, arity: int = 2, part: int = PART) -> DataFrame:
    """Put `leaves` into hash trees and return each with its proof and the root that its current digest leads to.

    `leaves` has `tree`, `key`, `leaf` and `current`, digests being text. Within
    a tree they are ordered by key, nulls first, ties by leaf. Every `arity`
    consecutive nodes, at the end fewer or even one, get a parent until one is
    left. Roots, ordered by the UTF-8 bytes of their tree's name, null first,
    form the last tree in the same way.

    Returns `key`, `leaf`, `subroot`, `root`, `proof` (the siblings on the way
    up, from left to right) and `folded_root`; a null `current` folds to null.
    Repeated leaves stay apart, and an empty table gives an empty result.
    `part` is the most nodes that a task holds at once.
    """
    shape = Shape(arity, next(n for n in count(1) if arity ** (n + 1) > part))
    # A name that is never null and sorts as the tree's own does.
    named = leaves.select(F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit("")).alias("tree"), "key", F.col("leaf").alias("digest"), "current")
    numbered = number_rows(named, [F.col("tree").asc(), F.col("key").asc_nulls_first(), F.col("digest").asc()])
    sizes = numbered.groupBy("tree").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("size"))
    nodes = numbered.join(sizes, "tree").select("tree", (F.col("position") - F.col("first")).alias("position"), "size", "digest", "key", "current")
    levels = _raise(nodes, shape)
    subroots = cut_lineage(number_rows(_roots(levels), [F.col("tree").asc()]), "subroots")
    last = _raise(subroots.select(F.lit("").alias("tree"), (F.col("position") - 1).alias("position"), F.lit(subroots.count()).alias("size"), "digest"), shape)
    root = [row["digest"] for row in _roots(last).collect()]
    ends = _roots(last).select("tree", F.col("digest").alias("subroot"), F.lit(None).cast(_PATH).alias("path"))
    above = _paths(last[0], _lower(last, ends, shape), shape).select((F.col("position") + 1).alias("position"), "path")
    above = subroots.join(above, "position").select("tree", F.col("digest").alias("subroot"), "path")

    def proven(part: list[tuple]) -> Iterator[tuple]:
        (*_, subroot, _, _, path), nodes = part[0], part[1:]
        levels = _grow([row[4] for row in nodes], nodes[0][3], shape)
        rest = [(Parent(step["run"]), step["slot"]) for step in path or []]
        later = [digest for parent, slot in rest for digest in parent.others(slot)]
        for at, (_, _, _, _, leaf, key, current, _) in enumerate(nodes):
            way, i = [], at
            for level in levels:
                way.append((level[i // shape.arity], i % shape.arity))
                i //= shape.arity
            folded = current
            if folded is not None:
                for parent, slot in way + rest:
                    folded = parent.fold(slot, folded)
            yield key, leaf, subroot, root[0], [digest for parent, slot in way for digest in parent.others(slot)] + later, folded

    kind = leaves.schema["key"].dataType.simpleString()
    return _by_part(nodes, shape, proven, f"key {kind}, leaf string, subroot string, root string, proof array<string>, folded_root string", _lower(levels, above, shape))


def audit(rows: DataFrame, fields: list[str], tree: str, key: str, current: str = "current", arity: int = 2) -> DataFrame:
    """Prove each of `rows`, and find the root that its fields lead to as they are now.

    `fields` are hashed in the order given. The struct column `current` holds
    the fields as found now; see `prove` for the rest.
    """
    now = leaf_digest(*[F.col(current)[field] for field in fields])
    leaves = rows.select(F.col(tree).alias("tree"), F.col(key).alias("key"), leaf_digest(*[F.col(field) for field in fields]).alias("leaf"), now.alias("current"))
    return prove(leaves, arity)
