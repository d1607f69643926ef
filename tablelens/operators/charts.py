"""The data behind charts: bars, histograms, scatter, lines, boxes and pies.

Drawing is left to the caller; these operators compute the plotted values
as DataFrames. Grouped forms drop rows whose key is NULL and keep key
values exactly as stored. Statistics that every row needs (min and max,
quartiles, totals) are one small row joined back by broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.dates import parse_text_date
from tablelens.functions.missing import field_type, not_missing, present_double
from tablelens.functions.names import column, quote, resolve
from tablelens.operators.aggregate import is_numeric_type
from tablelens.operators.joins import attach_constants, one_row
from tablelens.operators.quantiles import BROADCAST_GROUP_ROWS, exact_quantiles
from tablelens.operators.rows import number_rows
from tablelens.workspace import cut_lineage

# The thirteen chart spellings accepted, and the chart kind each one means.
CHART_KINDS = {
    "histogram": "hist",
    "hist": "hist",
    "bar": "bar",
    "bar chart": "bar",
    "scatter": "scatter",
    "scatter plot": "scatter",
    "line": "line",
    "line chart": "line",
    "box": "box",
    "boxplot": "box",
    "box plot": "box",
    "pie": "pie",
    "pie chart": "pie",
}


def _keyed(df: DataFrame, key: str) -> DataFrame:
    return df.where(column(df, key).isNotNull())


def category_means(df: DataFrame, value: str, key: str, output: str | None = None) -> DataFrame:
    """Mean of the present values of `value` per category of `key`."""
    k = resolve(df, key)
    name = output or f"mean_{resolve(df, value)}"
    return _keyed(df, k).groupBy(column(df, k)).agg(F.avg(present_double(df, value)).alias(name))


def value_counts(df: DataFrame, value: str, rank: bool = True) -> DataFrame:
    """How often each non-null value occurs; rank 1 is the most frequent, ties by value."""
    v = resolve(df, value)
    counts = _keyed(df, v).groupBy(column(df, v).alias("value")).agg(F.count("*").alias("count"))
    if not rank:
        return counts
    numbered = number_rows(counts, [F.col("count").desc(), F.col("value").asc()], name="rank")
    return numbered.select("value", "count", F.col("rank").cast("int").alias("rank"))


def value_shares(df: DataFrame, value: str) -> DataFrame:
    """Each non-null value, its count and its percentage of the non-null values."""
    counts = value_counts(df, value, rank=False)
    total = counts.agg(F.sum("count").alias("_total"))
    return attach_constants(counts, total).select(
        "value", "count", (F.lit(100.0) * F.col("count") / F.col("_total")).alias("share_pct")
    )


def group_shares(df: DataFrame, value: str, key: str, total_name: str | None = None) -> DataFrame:
    """Sum of the present values per category and its share of all categories.

    A pie cannot show a negative slice, so a negative category total fails
    the job with an error naming the category.
    """
    k = resolve(df, key)
    name = total_name or f"total_{resolve(df, value)}"
    sums = _keyed(df, k).groupBy(column(df, k)).agg(F.coalesce(F.sum(present_double(df, value)), F.lit(0.0)).alias(name))
    total = sums.agg(F.sum(name).alias("_all"))
    checked = sums.withColumn(
        name,
        F.when(F.col(name) < 0, F.raise_error(F.concat(F.lit("negative pie slice for category "), F.col(quote(k)).cast("string")))).otherwise(F.col(name)),
    )
    return attach_constants(checked, total).select(
        F.col(quote(k)), F.col(name), F.try_divide(F.lit(100.0) * F.col(name), F.col("_all")).alias("share_pct")
    )


def _present(df: DataFrame, value: str) -> DataFrame:
    return df.where(not_missing(df, value)).select(present_double(df, value).alias("_v"))


def _bins_frame(spark: SparkSession, lo: float, width: float, k: int) -> DataFrame:
    """The k bins as (bin, lower, upper), generated in parallel by spark.range."""
    return spark.range(1, k + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("upper"),
    )


def _bin_of(v: Column, lo: float, width: float, k: int) -> Column:
    """Bin index whose [lower, upper) holds v; the maximum falls in the last bin.

    The quotient gives a first guess; comparing with the bin's own edges
    (computed exactly as the bin table computes them) fixes last-bit cases.
    """
    if width == 0:  # the values are too large for edges half a unit apart
        return F.lit(k)
    guess = F.floor((v - F.lit(lo)) / F.lit(width)).cast("bigint") + 1
    guess = F.least(F.greatest(guess, F.lit(1)), F.lit(k))
    lower = F.lit(lo) + (guess - 1) * F.lit(width)
    upper = F.lit(lo) + guess * F.lit(width)
    fixed = F.when(v < lower, guess - 1).when((v >= upper) & (guess < k), guess + 1).otherwise(guess)
    return F.least(F.greatest(fixed, F.lit(1)), F.lit(k)).cast("int")


def histogram(df: DataFrame, value: str, bins: int | Sequence[float] = 10) -> DataFrame:
    """Histogram with `bins` equal bins from min to max, or with the given bin edges; empty bins kept."""
    values = _present(df, value)
    if not isinstance(bins, int):
        return _histogram_between(values, [float(e) for e in bins])
    stats = values.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi")).first()
    return _histogram(values, stats["lo"], stats["hi"], bins)


def _histogram_between(values: DataFrame, edges: list[float]) -> DataFrame:
    """Counts between neighbouring edges; the last bin includes its upper edge, values beyond the edges do not count."""
    if len(edges) < 2 or not all(a < b for a, b in pairwise(edges)):
        raise ValueError("give at least two bin edges in ascending order")
    v = F.col("_v")
    passed = F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge <= v))
    inside = values.where(v.between(edges[0], edges[-1]))
    counts = inside.groupBy(F.least(passed, F.lit(len(edges) - 1)).alias("bin")).agg(F.count("*").alias("count"))
    table = values.sparkSession.createDataFrame([(i, *ends) for i, ends in enumerate(pairwise(edges), 1)], "bin int, lower double, upper double")
    return table.join(counts, "bin", "left").select("bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def _histogram(values: DataFrame, lo: float | None, hi: float | None, k: int) -> DataFrame:
    spark = values.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / k
    counts = values.groupBy(_bin_of(F.col("_v"), lo, width, k).alias("bin")).agg(F.count("*").alias("count"))
    table = _bins_frame(spark, lo, width, k)
    return table.join(counts, "bin", "left").select("bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def auto_bin_count(n: int, lo: float, hi: float, q1: float, q3: float) -> int:
    """Bins from the smaller of the Sturges and Freedman-Diaconis widths."""
    span = hi - lo
    if span == 0:
        return 1
    sturges = span / (math.log2(n) + 1)
    fd = 2 * (q3 - q1) / (n ** (1 / 3))
    width = sturges if fd == 0 else min(sturges, fd)
    return max(1, math.ceil(span / width))


def auto_histogram(df: DataFrame, value: str) -> DataFrame:
    """Histogram whose bin count comes from the data (see `auto_bin_count`)."""
    values = _present(df, value)
    q = exact_quantiles(values, "_v", [0.0, 0.25, 0.75, 1.0], names=["lo", "q1", "q3", "hi"]).first()
    if q is None or q["n"] == 0:
        return _histogram(values, None, None, 1)
    k = auto_bin_count(q["n"], q["lo"], q["hi"], q["q1"], q["q3"])
    return _histogram(values, q["lo"], q["hi"], k)


def scatter_points(df: DataFrame, x: str, y: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """(x, y) as DOUBLE for rows where both are present; no aggregation."""
    xs, ys = present_double(df, x), present_double(df, y)
    extra = [column(df, c) for c in keep]
    return df.where(not_missing(df, x) & not_missing(df, y)).select(*extra, xs.alias("x"), ys.alias("y"))


def line_points(df: DataFrame, x: str, y: str, tie_breaker: str | None = None, name: str = "point") -> DataFrame:
    """Points ordered by x (dates, timestamps, numbers or dates held as text), numbered from 1.

    Equal x are ordered by the column `tie_breaker`, which is then returned too, or by y.
    """
    x_type = field_type(df, x)
    xs = parse_text_date(column(df, x)) if isinstance(x_type, T.StringType) else column(df, x)
    ys = present_double(df, y)
    ties = [column(df, tie_breaker).alias("_id")] if tie_breaker else []
    points = df.select(*ties, xs.alias("x"), ys.alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    numbered = number_rows(points, [F.col("x").asc(), F.col("_id" if ties else "y").asc()], name=name)
    return numbered.select(name, *[F.col("_id").alias(resolve(df, tie_breaker)) for _ in ties], "x", "y")


def box_stats(df: DataFrame, value: str, key: str | None = None, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values within whisker*IQR of the box) and points beyond."""
    by = ["_g"] if key else []
    rows = _keyed(df, key) if key else df
    values = rows.where(not_missing(df, value)).select(*([column(df, key).alias("_g")] if key else []), present_double(df, value).alias("_v"))
    q = exact_quantiles(values, "_v", [0.25, 0.5, 0.75], by=by, names=["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(*by, "n", "q1", "median", "q3", (F.col("q1") - whisker * iqr).alias("_lo"), (F.col("q3") + whisker * iqr).alias("_hi"))
    if key:
        fences = cut_lineage(fences, "fences")  # counted and joined, but computed once
        groups = fences.count()
        side = F.broadcast(fences) if groups <= BROADCAST_GROUP_ROWS else fences
        joined = values.join(side, "_g")
    else:
        fences = df.sparkSession.createDataFrame([one_row(fences)], fences.schema)
        joined = attach_constants(values, fences).select("_v", "_lo", "_hi")
    v = F.col("_v")
    whiskers = joined.groupBy(*([*by, "n", "q1", "median", "q3"] if key else [])).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"),
    )
    if not key:  # one row, even without any value
        whiskers = attach_constants(whiskers, fences)
    out = whiskers.select(
        *([F.col("_g").alias(resolve(df, key))] if key else []),
        F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "lower_whisker", "upper_whisker", F.col("outliers").cast("bigint").alias("outliers")
    )
    return out


def type_directed_aggregate(df: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Per category: the mean of each numeric value column, the count of any other."""
    k = resolve(df, key)
    exprs = []
    for value in values:
        name = resolve(df, value)
        data_type = field_type(df, name)
        if is_numeric_type(data_type) or isinstance(data_type, T.BooleanType):
            exprs.append(F.avg(present_double(df, name)).alias(f"avg_{name}"))
        else:
            exprs.append(F.count(column(df, name)).alias(f"count_{name}"))
    return _keyed(df, k).groupBy(column(df, k)).agg(*exprs)


def chart_kind(spelling: str) -> str:
    kind = CHART_KINDS.get(spelling.strip().lower())
    if kind is None:
        raise ValueError(f"unknown chart type {spelling!r}; use one of {', '.join(CHART_KINDS)}")
    return kind


def chart_data(df: DataFrame, plot_type: str, y_col: str, x_col: str | None = None, group_by: str | None = None, bins: int | str | Sequence[float] = "auto") -> DataFrame:
    """Dispatch a chart request to the operator computing its data.

    bar: category means of y by group_by (or x_col), or value counts of y;
    hist: histogram of y (`bins` a number, bin edges or "auto"); scatter and line:
    (x, y) points; box: box statistics of y, per group_by when given;
    pie: category shares of y by group_by, or value shares of y.
    """
    kind = chart_kind(plot_type)
    if kind == "bar":
        key = group_by or x_col
        return category_means(df, y_col, key) if key else value_counts(df, y_col)
    if kind == "hist":
        return auto_histogram(df, y_col) if bins == "auto" else histogram(df, y_col, int(bins) if isinstance(bins, str) else bins)
    if kind in ("scatter", "line"):
        if not x_col:
            raise ValueError(f"a {kind} chart needs x_col")
        if kind == "scatter":
            return scatter_points(df, x_col, y_col)
        return line_points(df, x_col, y_col)
    if kind == "box":
        return box_stats(df, y_col, group_by)
    return group_shares(df, y_col, group_by) if group_by else value_shares(df, y_col)
