"""Hash trees against a plain one built in memory, on made-up rows."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from tablelens.llm import merkle


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def grow(nodes, arity):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][i : i + arity]) for i in range(0, len(levels[-1]), arity)])
    return levels


def climb(levels, at, leaf, arity):
    """The siblings of node `at` on its way up, and the root that `leaf` in its place leads to."""
    proof = []
    for level in levels[:-1]:
        first = at - at % arity
        run = level[first : first + arity]
        proof += run[: at - first] + run[at - first + 1 :]
        leaf = h(*run[: at - first], leaf, *run[at - first + 1 :])
        at //= arity
    return proof, leaf


def brute_force(rows, arity):
    """Rows are (tree, key, leaf, current)."""
    trees = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        trees.setdefault(row[0], []).append(row)
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    grown = {name: grow([row[2] for row in trees[name]], arity) for name in names}
    last = grow([grown[name][-1][0] for name in names], arity)
    out = []
    for place, name in enumerate(names):
        for at, (_, key, leaf, current) in enumerate(trees[name]):
            proof, folded = climb(grown[name], at, current or "", arity)
            more, folded = climb(last, place, folded, arity)
            out.append((key, leaf, grown[name][-1][0], last[-1][0], proof + more, folded if current else None))
    return out


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize(("arity", "part", "sizes"), [(2, 1024, [1, 5, 0, 3000]), (2, 4, [1, 2, 3, 4, 5, 70, 64]), (3, 3, [1, 3, 28]), (2, 1024, [1]), (2, 1024, [])])
def test_proofs(spark, arity, part, sizes):
    random.seed(part)
    names = [None, "", "é", "z", "a", "=", "\U0001f600"]
    rows = [(name, None if i == 1 else i // 2, h(str(i)), random.choice([None, h(str(i)), h("x")])) for name, size in zip(names, sizes) for i in range(size)]
    random.shuffle(rows)
    leaves = spark.createDataFrame(rows, "tree string, key long, leaf string, current string")
    got = merkle.prove(leaves, arity, part)
    assert ordered(got.collect()) == ordered(brute_force(rows, arity))


def test_leaves(spark):
    """Fields are told apart by their length, and a changed row no longer leads to the root."""
    rows = [(1, "é", None, "x", (1, "é")), (2, None, 5, "", (2, None)), (3, "a", 7, "y", (3, "b")), (3, "a", 7, "y", None)]
    table = spark.createDataFrame(rows, "id long, text string, n long, leaf string, current struct<id:long,text:string>")
    got = merkle.audit(table, ["id", "text"], tree="n", key="id").collect()
    assert {(r["key"], r["leaf"]) for r in got} == {(1, h("1:12:é")), (2, h("1:2-")), (3, h("1:31:a"))}
    assert sorted((r["key"], r["folded_root"] == r["root"]) for r in got) == [(1, True), (2, True), (3, False), (3, False)]
