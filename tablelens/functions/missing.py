"""Missing values.

A value is missing when it is NULL or, in a floating-point column, NaN.
Spark treats NaN as an ordinary value (equal to itself, above every
number), so every statistic in this library goes through these helpers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.names import column, resolve
from tablelens.functions.numeric import strict_text_to_double


def is_floating(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.FloatType, T.DoubleType))


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[resolve(df, name)].dataType


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the cell is NULL, or NaN in a float column."""
    c = column(df, name)
    if is_floating(field_type(df, name)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, name: str) -> Column:
    """The cell value, with NaN turned into NULL so aggregates skip it."""
    c = column(df, name)
    if is_floating(field_type(df, name)):
        return F.nanvl(c, F.lit(None).cast(field_type(df, name)))
    return c


def present_double(df: DataFrame, name: str) -> Column:
    """The present value as DOUBLE (booleans as 0/1), NULL when missing.

    Text columns are converted strictly: any value that is not a number
    fails the job with an error naming the column.
    """
    data_type = field_type(df, name)
    c = column(df, name)
    if isinstance(data_type, T.BooleanType):
        return c.cast("int").cast("double")
    if isinstance(data_type, T.StringType):
        value = strict_text_to_double(c, resolve(df, name))
        return F.nanvl(value, F.lit(None).cast("double"))
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def not_missing(df: DataFrame, name: str) -> Column:
    """Predicate that keeps Parquet pushdown: `c IS NOT NULL AND NOT isnan(c)`."""
    return ~is_missing(df, name)
