"""Derived columns.

Users describe new columns as Spark SQL expressions, either as
`"expr AS name"` strings or as (name, expression) pairs. Operations run
in order and each sees the results of the ones before it: a new name is
appended, an existing one is replaced in place. Spark parses the
expressions; there is no expression language of our own.

An expression that needs a value of the whole column, such as its mean, is
a function of the table that takes it from `statistic`.

The helpers below give spreadsheet-like arithmetic where plain SQL
differs: division by zero is NULL instead of an error, integer division
floors, and the remainder takes the divisor's sign.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.names import quote

Operation = str | tuple[str, str | Column | Callable[[DataFrame], Column]]


def _split(df: DataFrame, op: Operation) -> tuple[str, Column]:
    if isinstance(op, tuple):
        name, expr = op
        return name, F.expr(expr) if isinstance(expr, str) else expr if isinstance(expr, Column) else expr(df)
    # Spark names a field of a struct by its alias, and one without by its place.
    first, second = (df.selectExpr(f"struct({before}{op}) AS s").schema["s"].dataType.names[-1] for before in ("", "0, "))
    if first != second or " as " not in " ".join(op.lower().split()):
        raise ValueError(f"operation {op!r} needs the form 'expression AS name'")
    return first, F.expr(op)


def statistic(df: DataFrame, aggregate: str) -> Column:
    """The value of an aggregate, such as `avg(salary)`, over all rows of `df`, for use in an expression on it."""
    return df.selectExpr(f"{aggregate} AS value").scalar()


def derive(df: DataFrame, operations: Sequence[Operation]) -> DataFrame:
    """Apply the operations in order; later ones see earlier results."""
    out = df
    for op in operations:
        name, expr = _split(out, op)
        out = out.withColumn(name, expr)
    return out


def safe_divide(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.try_divide(a, b)


def floor_divide(a: Column, b: Column) -> Column:
    """Largest integer not above a / b (NULL when b is 0)."""
    return F.floor(F.try_divide(a, b))


def floor_mod(a: Column, b: Column) -> Column:
    """a - b * floor(a / b): the remainder with the divisor's sign."""
    return a - b * floor_divide(a, b)


def natural_log(a: Column) -> Column:
    """ln(a), NULL for a <= 0."""
    return F.when(a > 0, F.log(a))


def keep_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(quote(n)) for n in names])
