"""Row operators: comparisons and filters, complete cases, sorts, numbering, top-k.

Filters stay plain Catalyst predicates so they reach the Parquet scan.
Sorting is Spark's range-partitioned sort; numbering a sorted table uses
per-partition counts instead of a window over the whole table, which
would pull every row into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.missing import field_type, is_floating, is_missing
from tablelens.functions.names import column, quote, resolve, resolve_all
from tablelens.functions.numeric import is_decimal_text, text_to_double
from tablelens.workspace import cut_lineage

OPERATORS = (">", ">=", "<", "<=", "==", "!=")


@dataclass(frozen=True)
class Comparison:
    """`column operator value`, as a user states it."""

    column: str
    operator: str
    value: Any


def _is_number(value: Any) -> bool:
    if isinstance(value, bool):
        return False
    try:
        float(value)
    except (TypeError, ValueError):
        return False
    return True


def numeric_text_columns(df: DataFrame, conditions: Sequence[Comparison]) -> set[str]:
    """Text columns compared with a number that hold nothing but numbers, over all rows of `df`."""
    compared = {resolve(df, c.column) for c in conditions if _is_number(c.value)}
    texts = sorted(n for n in compared if isinstance(field_type(df, n), T.StringType))
    if not texts:
        return set()
    numeric = df.agg(*[F.bool_and(is_decimal_text(column(df, n))) for n in texts]).first()
    return {n for n, all_numbers in zip(texts, numeric) if all_numbers}


def comparison(df: DataFrame, cond: Comparison, as_number: bool = False) -> Column:
    """Predicate for one comparison with the missing-value rules users expect.

    `!=` holds for a missing value; every other operator fails on it. NaN
    in a float column counts as missing. Text compares exactly, or by its
    numeric value with `as_number`.
    """
    op = "==" if cond.operator == "=" else cond.operator
    if op not in OPERATORS:
        raise ValueError(f"unknown operator {cond.operator!r}; use one of {', '.join(OPERATORS)}")
    c = column(df, cond.column)
    value = F.lit(cond.value)
    missing = is_missing(df, cond.column)
    if as_number:
        c = F.nanvl(text_to_double(c), F.lit(None).cast("double"))
        value, missing = F.lit(float(cond.value)), c.isNull()
    elif isinstance(field_type(df, cond.column), T.StringType):
        value = F.lit(str(cond.value))
    if op == "!=":
        return missing | (c != value)
    test = {">": c > value, ">=": c >= value, "<": c < value, "<=": c <= value, "==": c == value}[op]
    if is_floating(field_type(df, cond.column)):
        # `NOT isnan(c)` keeps the predicate pushable to the Parquet reader.
        return test & ~F.isnan(c)
    return test


def filter_rows(df: DataFrame, conditions: Sequence[Comparison]) -> DataFrame:
    """Rows meeting every comparison (a conjunction).

    A text column of nothing but numbers compares with a number by value, so
    "10" is more than 9; its texts are returned unchanged.
    """
    if not conditions:
        raise ValueError("give at least one comparison")
    numeric = numeric_text_columns(df, conditions)
    tests = [comparison(df, c, resolve(df, c.column) in numeric) for c in conditions]
    predicate = tests[0]
    for test in tests[1:]:
        predicate = predicate & test
    return df.where(predicate)


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows missing a value (NULL, or NaN in float columns) in any listed column."""
    keep = F.lit(True)
    for name in columns:
        keep = keep & ~is_missing(df, name)
    return df.where(keep)


def lenient_number(df: DataFrame, name: str) -> Column:
    """A column as DOUBLE: numbers cast, numeric text parsed, anything else NULL."""
    data_type = field_type(df, name)
    c = column(df, name)
    if isinstance(data_type, T.StringType):
        return text_to_double(c)
    if isinstance(data_type, (T.NumericType, T.BooleanType)):
        return c.cast("double")
    return c.try_cast("double")


def convert_if_numeric(df: DataFrame, name: str) -> DataFrame:
    """Convert a text column to DOUBLE only if every present value is numeric; otherwise leave it.

    The decision is one count over the whole column, taken before any
    filter, so it never depends on which rows a later predicate keeps.
    """
    resolved = resolve(df, name)
    if not isinstance(field_type(df, resolved), T.StringType):
        return df
    c = F.col(quote(resolved))
    bad = df.agg(F.count_if(c.isNotNull() & ~is_decimal_text(c)).alias("bad")).first()["bad"]
    return df.withColumn(resolved, text_to_double(c)) if bad == 0 else df


def coerce_and_filter(df: DataFrame, name: str, operator: str, value: float) -> DataFrame:
    """Replace a column by its lenient numeric value, drop missing ones, keep `column op value`."""
    resolved = resolve(df, name)
    converted = df.withColumn(resolved, lenient_number(df, resolved))
    c = F.col(quote(resolved))
    op = "==" if operator == "=" else operator
    tests = {">": c > value, ">=": c >= value, "<": c < value, "<=": c <= value, "==": c == value, "!=": c != value}
    if op not in tests:
        raise ValueError(f"unknown operator {operator!r}")
    return converted.where(c.isNotNull() & ~F.isnan(c) & tests[op])


def sort_keys(df: DataFrame, columns: Sequence[str], ascending: bool = True) -> list[Column]:
    """Sort keys in one direction with missing values (NULL and NaN) last."""
    keys = []
    for name in columns:
        c = column(df, name)
        if is_floating(field_type(df, name)):
            c = F.nanvl(c, F.lit(None).cast(field_type(df, name)))
        keys.append(c.asc_nulls_last() if ascending else c.desc_nulls_last())
    return keys


def sort_rows(df: DataFrame, columns: Sequence[str], order: str = "asc", tie_breakers: Sequence[str] = ()) -> list[Column]:
    """Keys for sorting by `columns` in one direction ("asc" or "desc"), then ascending tie-breakers."""
    if order not in ("asc", "desc"):
        raise ValueError(f"order must be 'asc' or 'desc', not {order!r}")
    keys = sort_keys(df, resolve_all(df, columns), ascending=order == "asc")
    return keys + sort_keys(df, resolve_all(df, tie_breakers), ascending=True)


def number_rows(df: DataFrame, keys: Sequence[Column], name: str = "position") -> DataFrame:
    """Sort by `keys` and number the rows 1, 2, ... in that order.

    Spark sorts by range partitioning; each row's number is its offset
    inside its partition plus the row counts of the partitions before it.
    The sorted rows are written to the shared folder first, so the partition
    layout the offsets describe cannot change when a task is retried.
    """
    # A per-row id as the last key lets the range partitioner split a block of
    # identical keys (say, one row repeated for a third of the table) across
    # tasks; identical rows may take any of their consecutive positions.
    spread = df.select("*", F.monotonically_increasing_id().alias("_tie"))
    ordered = spread.orderBy(*keys, F.col("_tie"))
    tagged = ordered.select(
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
        *[F.col(quote(c)) for c in df.columns],
    )
    tagged = cut_lineage(tagged, "sorted")
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    # One row per partition: the running total needs no shuffle of data rows.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select((F.col("_offset") + local + 1).alias(name), *[F.col(quote(c)) for c in df.columns])


def top_rows(df: DataFrame, keys: Sequence[Column], k: int = 5, name: str = "sort_position") -> DataFrame:
    """The first `k` rows under `keys`, numbered from 1 (a distributed top-k, no full sort)."""
    top = df.orderBy(*keys).limit(k)
    # The window sees only the `k` rows left by the limit.
    w = Window.orderBy(*keys)
    return top.select(F.row_number().over(w).cast("int").alias(name), *[F.col(quote(c)) for c in df.columns])
