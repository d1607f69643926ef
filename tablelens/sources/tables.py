"""Reading stored tables.

Tables are Parquet files or folders named after the table inside a
folder. "First rows" means stored order: file order, then row order in
the file, which Spark exposes as the hidden `_metadata` columns of a
file scan without blocking filter pushdown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: str | None = None) -> DataFrame:
    """Read table `name` from `folder`, optionally with an explicit schema."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(folder, name))


def stored_order(df: DataFrame) -> list[Column]:
    """Sort keys giving a file scan's stored order (file, then row within the file)."""
    return [F.col("_metadata.file_path"), F.col("_metadata.row_index")]


def read_table_head(spark: SparkSession, folder: str, name: str, rows: int) -> DataFrame:
    """The table restricted to its first files (in path order) that together hold `rows` rows.

    A preview of a huge table then reads one or a few files instead of all
    of them; Parquet row counts come from file footers. Combine with
    `stored_order` to take the first rows.
    """
    table = read_table(spark, folder, name)
    chosen: list[str] = []
    covered = 0
    for path in sorted(table.inputFiles()):
        chosen.append(path)
        covered += spark.read.schema(table.schema).parquet(path).count()
        if covered >= rows:
            break
    if not chosen:
        return table
    return spark.read.schema(table.schema).parquet(*chosen)
