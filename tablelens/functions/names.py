"""Column-name resolution.

Users type names loosely ("Salary ", "unit price"). Every operator
resolves a requested name against the schema ignoring case and
surrounding white space, and keeps the table's own spelling in its
output. An exact match always wins over a loose one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ColumnNotFound(KeyError):
    pass


class AmbiguousColumn(KeyError):
    pass


def normalise_name(name: str) -> str:
    """Trimmed, lower-cased form used for loose matching and renaming."""
    return name.strip().lower()


def quote(name: str) -> str:
    """Backtick-quote a name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def resolve(df: DataFrame, name: str) -> str:
    """Return the table's spelling of `name`, matched loosely."""
    names = df.columns
    if name in names:
        return name
    wanted = normalise_name(name)
    hits = [n for n in names if normalise_name(n) == wanted]
    if not hits:
        raise ColumnNotFound(f"column {name!r} not found; available columns: {', '.join(names)}")
    if len(hits) > 1:
        raise AmbiguousColumn(f"column {name!r} matches several columns: {', '.join(hits)}")
    return hits[0]


def resolve_all(df: DataFrame, names: Iterable[str]) -> list[str]:
    return [resolve(df, n) for n in names]


def column(df: DataFrame, name: str) -> Column:
    """A Column reference to the resolved name, safe for dots and spaces."""
    return F.col(quote(resolve(df, name)))


def normalise_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its trimmed lower-case form; fail on collisions."""
    new = [normalise_name(n) for n in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise AmbiguousColumn(f"columns {seen[n]!r} and {old!r} both normalise to {n!r}")
        seen[n] = old
    return df.toDF(*new)
