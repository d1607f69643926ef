"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of `folder` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def same(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> None:
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: width {len(a)} != {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert same(x, y, rel), f"row {i} column {j}: {x!r} != {y!r}\nspark={a}\nsql={b}"


def spark_rows(df) -> list[tuple]:
    return normalise(tuple(r) for r in df.collect())


def sql_rows(con, sql: str) -> list[tuple]:
    return normalise(con.execute(sql).fetchall())
