"""Compute one column of a DataFrame from another with Arrow functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_columns(table: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """`table.mapInArrow` for `work` that keeps the columns, which it sees as `c0`, `c1` and so on; their own names may hold dots."""
    plain = table.toDF(*[f"c{i}" for i in range(len(table.columns))])
    return plain.mapInArrow(work, plain.schema).toDF(*table.columns)


def with_column(table: DataFrame, name: str, source: str, kind: str, make: Callable[[pa.Array], Iterator[pa.Array]]) -> DataFrame:
    """`table` with column `name` of type `kind` made from column `source`.

    `make` gets the source column of a batch and yields the new column in
    pieces, so that it can bound the memory of each. An existing column of
    that name is replaced in its place; all rows and other columns stay.
    """
    given = table if name == source else table.withColumn(name, F.lit(None).cast(kind))
    place, at = given.columns.index(source), given.columns.index(name)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for column in make(batch.column(place)):
                part = batch.slice(start, len(column))
                start += len(column)
                yield pa.RecordBatch.from_arrays([*part.columns[:at], column, *part.columns[at + 1 :]], batch.schema.names)

    return map_columns(given, fill)
