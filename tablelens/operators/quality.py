"""Data-quality profiling: missing values, duplicates, cardinality, shape, issues, score.

Each measure is one aggregation over the whole table, written wide (one
expression per column) and reshaped into one row per column, so a profile
costs a fixed number of scans however many columns the table has. Exact
distinct counts get their own aggregation (Spark plans several
`count(DISTINCT ...)` with one Expand), and medians go through the
exact-quantile helper.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.missing import is_missing, present, present_double
from tablelens.functions.names import quote, resolve_all
from tablelens.operators.aggregate import is_numeric_type, numeric_columns, wide_to_long
from tablelens.operators.joins import attach_constants, one_row
from tablelens.operators.quantiles import exact_quantiles

# Width in bytes of one present value of each fixed-width type.
FIXED_WIDTH = {
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.IntegerType: 4,
    T.FloatType: 4,
    T.DateType: 4,
    T.ShortType: 2,
    T.ByteType: 1,
    T.BooleanType: 1,
}

def type_name(data_type: T.DataType) -> str:
    return data_type.simpleString()


def _comparable(data_type: T.DataType) -> bool:
    """Map columns cannot be grouped or compared, so they get no distinct count."""
    return not isinstance(data_type, T.MapType)


def missing_values(df: DataFrame) -> DataFrame:
    """Missing count and percentage (0-100) of every column."""
    names = df.columns
    row = df.agg(F.count("*").alias("rows"), *[F.count_if(is_missing(df, n)).alias(f"m{i}") for i, n in enumerate(names)])
    long = wide_to_long(row, names, {"missing_count": ("m{i}", "bigint"), "rows": ("rows", "bigint")})
    return long.select(
        "column_name",
        "missing_count",
        F.try_divide(F.col("missing_count") * 100.0, F.col("rows")).alias("missing_pct"),
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows, distinct rows and repeats, with NULL = NULL and NaN treated as NULL.

    Distinct rows come from a grouping on all columns, which Spark
    pre-aggregates per partition, so a heavily repeated row costs one row
    per partition in the shuffle.
    """
    keys = [present(df, n).alias(f"k{i}") for i, n in enumerate(df.columns)]
    groups = df.select(*keys).groupBy(*[f"k{i}" for i in range(len(keys))]).agg(F.count("*").alias("c"))
    totals = groups.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("rows"), F.count("*").alias("distinct_rows"))
    return totals.select(
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
    )


def cardinality(df: DataFrame) -> DataFrame:
    """Exact number of distinct present values of every column."""
    names = df.columns
    exprs = [
        F.count_distinct(present(df, n)).alias(f"d{i}")
        for i, n in enumerate(names)
        if _comparable(df.schema[n].dataType)
    ]
    row = df.agg(*exprs) if exprs else df.limit(1).select(F.lit(1).alias("_"))
    return wide_to_long(row, names, {"distinct_count": ("d{i}", "bigint")}).select("column_name", "distinct_count")


def approx_cardinality(df: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct present values per column (one pass, fixed memory)."""
    names = df.columns
    exprs = [
        F.approx_count_distinct(present(df, n), relative_error).alias(f"d{i}")
        for i, n in enumerate(names)
        if _comparable(df.schema[n].dataType)
    ]
    row = df.agg(*exprs)
    return wide_to_long(row, names, {"approx_distinct": ("d{i}", "bigint")}).select("column_name", "approx_distinct")


def _corrected_shape(n: Column, sd: Column, g1: Column, g2: Column) -> tuple[Column, Column]:
    """Bias-corrected sample skewness (G1) and excess kurtosis (G2)."""
    n = n.cast("double")
    skew = (
        F.when(n < 3, F.lit(None))
        .when(sd == 0, F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )
    kurt = (
        F.when(n < 4, F.lit(None))
        .when(sd == 0, F.lit(0.0))
        .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    )
    return skew.cast("double"), kurt.cast("double")


def _moment_exprs(df: DataFrame, indexed: Sequence[tuple[int, str]]) -> list[Column]:
    """Moment aggregates of each (index, column), aliased by that index."""
    exprs = []
    for i, name in indexed:
        v = present_double(df, name)
        exprs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.stddev_pop(v).alias(f"sdp{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    return exprs


def _with_shape(df: DataFrame, row: DataFrame, indexed: Sequence[tuple[int, str]]) -> DataFrame:
    """Add the third and fourth standardised moments of each column to its other moments.

    Values are standardised before they are raised to a power, so spreads
    whose own powers would vanish still give the right shape.
    """
    known, exprs = one_row(row), []
    for i, name in indexed:
        z = F.try_divide(present_double(df, name) - F.lit(known[f"mean{i}"]), F.lit(known[f"sdp{i}"]))
        exprs += [F.avg(z * z * z).alias(f"g1_{i}"), (F.avg(z * z * z * z) - 3).alias(f"g2_{i}")]
    constants = df.sparkSession.createDataFrame([known], row.schema)
    return attach_constants(constants, df.agg(*exprs)) if exprs else constants


MOMENT_FIELDS = {
    "n": ("n{i}", "bigint"),
    "mean": ("mean{i}", "double"),
    "std": ("std{i}", "double"),
    "sdp": ("sdp{i}", "double"),
    "min": ("min{i}", "double"),
    "max": ("max{i}", "double"),
    "g1": ("g1_{i}", "double"),
    "g2": ("g2_{i}", "double"),
}


def _shape_columns() -> list[Column]:
    skew, kurt = _corrected_shape(F.col("n"), F.col("sdp"), F.col("g1"), F.col("g2"))
    return [F.col("mean"), F.col("std"), F.col("min"), F.col("max"), skew.alias("skewness"), kurt.alias("kurtosis")]


def _moments(df: DataFrame, names: Sequence[str]) -> DataFrame:
    indexed = list(enumerate(names))
    row = _with_shape(df, df.agg(*_moment_exprs(df, indexed)), indexed)
    long = wide_to_long(row, names, MOMENT_FIELDS)
    return long.select("column_name", "position", "n", *_shape_columns())


def _medians(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Exact median of each column, computed per column in long form."""
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, median double")
    structs = [F.struct(F.lit(n).alias("column_name"), present_double(df, n).alias("v")) for n in names]
    long = df.select(F.inline(F.array(*structs))).where(F.col("v").isNotNull())
    return exact_quantiles(long, "v", [0.5], by=["column_name"], names=["median"]).drop("n")


def numeric_profile(df: DataFrame) -> DataFrame:
    """Centre, spread, range and shape of every numeric (non-boolean) column."""
    names = numeric_columns(df)
    if not names:
        return df.sparkSession.createDataFrame(
            [], "column_name string, mean double, median double, std double, min double, max double, skewness double, kurtosis double"
        )
    moments = _moments(df, names)
    medians = _medians(df, names)
    joined = moments.join(F.broadcast(medians), "column_name", "left")
    return joined.select("column_name", "mean", "median", "std", "min", "max", "skewness", "kurtosis")


def _issue_frame(df: DataFrame, with_moments: bool = False) -> DataFrame:
    """Per column: type, missing count, distinct count and issue list (and moments when asked).

    Row count, missing counts and moments come from one aggregation, distinct
    counts from a second, so the table is scanned twice whatever its width.
    """
    names = df.columns
    numeric = [n for n in names if is_numeric_type(df.schema[n].dataType)]
    exprs = [F.count("*").alias("rows"), *[F.count_if(is_missing(df, n)).alias(f"m{i}") for i, n in enumerate(names)]]
    # Moments of the numeric columns, indexed by their place among all columns.
    indexed = [(i, n) for i, n in enumerate(names) if n in numeric] if with_moments else []
    row = df.agg(*exprs, *_moment_exprs(df, indexed))
    row = _with_shape(df, row, indexed) if indexed else row
    fields = {"missing_count": ("m{i}", "bigint"), "rows": ("rows", "bigint")}
    if with_moments:
        fields.update(MOMENT_FIELDS)
    facts = wide_to_long(row, names, fields)
    distinct = cardinality(df)
    types = df.sparkSession.createDataFrame(
        [(n, type_name(df.schema[n].dataType), is_numeric_type(df.schema[n].dataType)) for n in names],
        "column_name string, data_type string, numeric boolean",
    )
    profile = facts.join(F.broadcast(types), "column_name").join(F.broadcast(distinct), "column_name")
    profile = profile.withColumn("missing_pct", F.try_divide(F.col("missing_count") * 100.0, F.col("rows")))
    d = F.col("distinct_count")
    numeric_issue = (
        F.when(~F.col("numeric"), F.lit(None))
        .when(d == 1, F.lit("constant"))
        .when((d < 5) & (d < F.col("rows") / 2), F.lit("low_cardinality"))
    )
    issues = F.filter(
        F.array(F.when(F.col("missing_count") > 0, F.lit("missing")), numeric_issue),
        lambda x: x.isNotNull(),
    )
    return profile.withColumn("issues", F.array_sort(issues))


def quality_issues(df: DataFrame) -> DataFrame:
    """One row per column and issue: missing, constant or low_cardinality."""
    frame = _issue_frame(df)
    return frame.select("column_name", "data_type", F.explode("issues").alias("issue"))


def quality_report_columns(df: DataFrame) -> DataFrame:
    """The per-column part of the quality report."""
    frame = _issue_frame(df, with_moments=True)
    medians = _medians(df, numeric_columns(df))
    frame = frame.join(F.broadcast(medians), "column_name", "left")
    shape = dict(zip(["mean", "std", "min", "max", "skewness", "kurtosis"], _shape_columns()))

    def numeric_only(name: str) -> Column:
        return F.when(F.col("numeric"), shape[name]).cast("double").alias(name)

    return frame.select(
        "column_name",
        "data_type",
        "missing_count",
        "missing_pct",
        "distinct_count",
        "issues",
        numeric_only("mean"),
        F.col("median"),
        numeric_only("std"),
        numeric_only("min"),
        numeric_only("max"),
        numeric_only("skewness"),
        numeric_only("kurtosis"),
    )


def quality_report_table(df: DataFrame) -> DataFrame:
    """Table size, duplicate rows, missing cells, columns with issues and the 50-100 score."""
    frame = _issue_frame(df)
    columns = len(df.columns)
    per_column = frame.agg(
        F.coalesce(F.sum("missing_count"), F.lit(0)).cast("bigint").alias("missing_cells"),
        F.count_if(F.size("issues") > 0).cast("int").alias("columns_with_issues"),
    )
    dups = duplicate_rows(df)
    joined = attach_constants(dups, per_column)
    return joined.select(
        "rows",
        F.lit(columns).cast("int").alias("columns"),
        "duplicate_rows",
        "missing_cells",
        "columns_with_issues",
        (F.lit(100.0) - F.lit(50.0) * F.col("columns_with_issues") / F.lit(columns)).alias("quality_score"),
    )


def quality_report(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The full quality report: (one row for the table, one row per column)."""
    return quality_report_table(df), quality_report_columns(df)


def data_size(df: DataFrame) -> DataFrame:
    """Logical size in bytes of the present values of each column."""
    names = df.columns
    exprs = []
    for i, name in enumerate(names):
        data_type = df.schema[name].dataType
        c = F.col(quote(name))
        if isinstance(data_type, (T.StringType, T.BinaryType)):
            exprs.append(F.coalesce(F.sum(F.octet_length(c)), F.lit(0)).alias(f"b{i}"))
        elif type(data_type) in FIXED_WIDTH:
            exprs.append((F.count(present(df, name)) * F.lit(FIXED_WIDTH[type(data_type)])).alias(f"b{i}"))
        elif isinstance(data_type, T.DecimalType):
            exprs.append((F.count(c) * F.lit(16 if data_type.precision > 18 else 8)).alias(f"b{i}"))
    row = df.agg(*exprs)
    long = wide_to_long(row, names, {"bytes": ("b{i}", "bigint")})
    types = {n: type_name(df.schema[n].dataType) for n in names}
    mapping = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(types[n]))])
    return long.select("column_name", mapping[F.col("column_name")].alias("data_type"), "bytes")


def column_listing(df: DataFrame, numeric_only: bool = False) -> DataFrame:
    """Columns with 1-based position and lower-case Spark SQL type name."""
    rows = [
        (i + 1, f.name, type_name(f.dataType))
        for i, f in enumerate(df.schema.fields)
        if not numeric_only or is_numeric_type(f.dataType)
    ]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def first_rows(df: DataFrame, order: Sequence[Column], n: int = 5, columns: Sequence[str] | None = None) -> DataFrame:
    """The first `n` rows in the given order, numbered from 1, with chosen columns in the order asked."""
    names = resolve_all(df, columns) if columns else df.columns
    keyed = df.select(*[F.col(quote(c)) for c in names], *[o.alias(f"_o{i}") for i, o in enumerate(order)])
    top = keyed.orderBy(*[f"_o{i}" for i in range(len(order))]).limit(n)
    # The window sees only the `n` rows left by the limit.
    w = Window.orderBy(*[f"_o{i}" for i in range(len(order))])
    return top.select(F.row_number().over(w).cast("int").alias("row_position"), *[F.col(quote(c)) for c in names])


def example_values(df: DataFrame, order: Sequence[Column], n: int = 5) -> DataFrame:
    """The first `n` values of every column as text, missing values included."""
    top = first_rows(df, order, n)
    structs = [
        F.struct(F.lit(name).alias("column_name"), F.col("row_position"), F.col(quote(name)).cast("string").alias("value"))
        for name in df.columns
    ]
    return top.select(F.inline(F.array(*structs)))
