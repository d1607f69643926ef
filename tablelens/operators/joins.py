"""Joining a large table to a small one.

A small side (file headers, per-group statistics, a folder listing) is
broadcast only after counting it: a side that has grown past the limit
is joined by shuffle instead, where adaptive execution splits any
partition that one hot key makes too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast to every task.
BROADCAST_ROWS = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """`big.join(small, on, how)`, broadcasting `small` when it has at most `max_rows` rows."""
    rows = small.count()
    side = F.broadcast(small) if rows <= max_rows else small
    return big.join(side, on, how)


def one_row(row_df: DataFrame):
    """The single row of a global aggregate (an aggregate without keys always yields one)."""
    rows = row_df.take(2)
    if len(rows) != 1:
        raise ValueError(f"expected exactly one row of statistics, got {len(rows)}")
    return rows[0]


def attach_constants(df: DataFrame, row_df: DataFrame) -> DataFrame:
    """Add the values of a one-row statistics table to every row of `df` as constants.

    The statistics are read once (a few values) and enter the plan as
    literals, so the result is a plain projection of `df`: no join, no
    shuffle, and filters on the constants stay simple comparisons.
    Primitive values and arrays of them are supported.
    """
    row = one_row(row_df)
    return df.select("*", *[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in row_df.schema.fields])
