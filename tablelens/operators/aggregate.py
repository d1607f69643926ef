"""Aggregations: column statistics, grouped statistics, summaries, correlation.

All statistics skip missing values (NULL, and NaN in float columns); an
empty sum is 0. Grouped forms drop rows whose key is NULL and keep key
values exactly as stored. Everything is one lazy aggregation (plus the
exact-quantile helper for medians), so Spark combines partial aggregates
on the map side and only one small row per group crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.missing import is_floating, not_missing, present, present_double
from tablelens.functions.names import column, resolve, resolve_all
from tablelens.operators.joins import attach_constants
from tablelens.operators.quantiles import exact_quantiles

# Statistic names accepted by `aggregate`, in their canonical order.
STATISTICS = ("count", "sum", "mean", "min", "max", "std", "median", "nunique")


class UnknownStatistic(ValueError):
    pass


def is_numeric_type(data_type: T.DataType) -> bool:
    """Integer, floating-point or decimal; booleans are not numeric here."""
    return isinstance(data_type, T.NumericType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]


def _sum(value: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        raise TypeError("sum is not defined for text columns")
    if isinstance(data_type, T.BooleanType):
        value = value.cast("bigint")
    return F.coalesce(F.sum(value), F.lit(0).cast("double" if is_floating(data_type) else "bigint"))


def _stat_expr(name: str, value: Column, data_type: T.DataType) -> Column:
    numeric = value.cast("int") if isinstance(data_type, T.BooleanType) else value
    if name == "count":
        return F.count(value)
    if name == "sum":
        return _sum(value, data_type)
    if name == "mean":
        return F.avg(numeric)
    if name == "min":
        return F.min(value)
    if name == "max":
        return F.max(value)
    if name == "std":
        return F.stddev_samp(numeric)
    if name == "nunique":
        return F.count_distinct(value)
    raise UnknownStatistic(name)


def check_statistics(funcs: Sequence[str] | None) -> list[str]:
    if funcs is None:
        return list(STATISTICS)
    names = [f.strip().lower() for f in funcs]
    unknown = [f for f in names if f not in STATISTICS]
    if unknown:
        raise UnknownStatistic(f"unknown statistics {unknown}; choose from {', '.join(STATISTICS)}")
    return names


def aggregate(
    df: DataFrame,
    column_name: str | None = None,
    funcs: Sequence[str] | None = None,
    group_by: str | None = None,
) -> DataFrame:
    """Statistics of one column, over the table or per value of `group_by`.

    With no column, counts rows (per group when grouped). Statistics are
    computed over present values; `median` is exact and interpolated.
    """
    key = resolve(df, group_by) if group_by else None
    rows = df.where(column(df, key).isNotNull()) if key else df
    # The key has a name of its own until the end, as it may be called like a statistic.
    keys, by = ([column(df, key).alias("_key")], ["_key"]) if key else ([], [])
    if column_name is None:
        if funcs:
            raise UnknownStatistic(f"name the column to compute {', '.join(funcs)} of")
        return rows.groupBy(*keys).agg(F.count("*").alias("count")).select(*[F.col(k).alias(key) for k in by], "count")
    name = resolve(df, column_name)
    data_type = df.schema[name].dataType
    stats = check_statistics(funcs)
    value = present(df, name)
    exprs = [_stat_expr(s, value, data_type).alias(s) for s in stats if s != "median"]
    grouped = rows.groupBy(*keys).agg(*(exprs or [F.count("*").alias("_rows")]))
    if "median" in stats:
        values = rows.where(not_missing(df, name)).select(*keys, value.cast("double").alias("_v"))
        medians = exact_quantiles(values, "_v", [0.5], by=by, names=["median"]).drop("n")
        if keys:
            grouped = grouped.join(medians, by, "left")
        else:
            # A global aggregate always yields one row, NULL when no value is present.
            grouped = attach_constants(grouped, medians.agg(F.max("median").alias("median")))
    return grouped.select(*[F.col(k).alias(key) for k in by], *stats)


def count_rows(df: DataFrame, group_by: str) -> DataFrame:
    """Rows per non-null key value, repeats included."""
    key = resolve(df, group_by)
    return df.where(column(df, key).isNotNull()).groupBy(column(df, key)).agg(F.count("*").alias("rows"))


def wide_to_long(row: DataFrame, names: Sequence[str], fields: dict[str, tuple[str, str]]) -> DataFrame:
    """Turn one wide row into one row per column.

    `fields` maps an output field to (column template with `{i}`, SQL type);
    the template is filled with each column's index in `names`.
    """
    structs = []
    for i, name in enumerate(names):
        parts = [F.lit(name).alias("column_name"), F.lit(i + 1).alias("position")]
        for out, (template, sql_type) in fields.items():
            source = template.format(i=i)
            value = F.col(source) if source in row.columns else F.lit(None)
            parts.append(value.cast(sql_type).alias(out))
        structs.append(F.struct(*parts))
    if not structs:
        schema = "column_name string, position int, " + ", ".join(f"{k} {t}" for k, (_, t) in fields.items())
        return row.sparkSession.createDataFrame([], schema)
    return row.select(F.inline(F.array(*structs)))


def summary_statistics(df: DataFrame) -> DataFrame:
    """Mean, max, min, sum (0 when empty) and count of every numeric column."""
    names = numeric_columns(df)
    exprs = []
    for i, name in enumerate(names):
        v = present_double(df, name)
        exprs += [
            F.avg(v).alias(f"mean{i}"),
            F.max(v).alias(f"max{i}"),
            F.min(v).alias(f"min{i}"),
            F.coalesce(F.sum(v), F.lit(0.0)).alias(f"sum{i}"),
            F.count(v).alias(f"count{i}"),
        ]
    row = df.agg(*exprs) if exprs else df.limit(0)
    long = wide_to_long(
        row,
        names,
        {
            "mean": ("mean{i}", "double"),
            "max": ("max{i}", "double"),
            "min": ("min{i}", "double"),
            "sum": ("sum{i}", "double"),
            "count": ("count{i}", "bigint"),
        },
    )
    return long.select("column_name", "mean", "max", "min", "sum", "count")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of the numeric columns among `columns`.

    Booleans count as 0/1. Only rows complete in all used columns are used.
    A constant column (or fewer than two rows) gives NULL instead of failing.
    """
    names = [n for n in resolve_all(df, columns) if is_numeric_type(df.schema[n].dataType) or isinstance(df.schema[n].dataType, T.BooleanType)]
    if not names:
        raise ValueError("none of the requested columns is numeric")
    values = df.select(*[present_double(df, n).alias(f"c{i}") for i, n in enumerate(names)]).dropna()
    exprs = [F.count("*").alias("n")]
    for i in range(len(names)):
        exprs.append(F.stddev_samp(f"c{i}").alias(f"sd{i}"))
        for j in range(i + 1, len(names)):
            exprs.append(F.covar_samp(f"c{i}", f"c{j}").alias(f"cov{i}_{j}"))
    row = values.agg(*exprs)
    structs = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if i == j:
                corr = F.when(F.col(f"sd{i}") > 0, F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                corr = F.try_divide(F.col(f"cov{lo}_{hi}"), F.col(f"sd{i}") * F.col(f"sd{j}"))
                corr = F.when((F.col(f"sd{i}") > 0) & (F.col(f"sd{j}") > 0), corr)
            structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), corr.cast("double").alias("corr")))
    return row.select(F.inline(F.array(*structs)))


def center_on_mean(df: DataFrame, column_name: str, output: str | None = None) -> DataFrame:
    """Subtract the column's table-wide mean from every row (the mean enters as a constant)."""
    name = resolve(df, column_name)
    out = output or f"{name}_centered"
    mean = df.agg(F.avg(present_double(df, name)).alias("_mean"))
    return attach_constants(df, mean).withColumn(out, present_double(df, name) - F.col("_mean")).drop("_mean")
