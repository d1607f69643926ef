"""Outlier detection: interquartile fences and standard scores.

The statistics are one small row (or one row per group); they are
attached to the data with a broadcast join and the rows are filtered in
the same pass, so the table is read once for the statistics and once for
the rows. Missing values are never outliers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.missing import not_missing, present_double
from tablelens.functions.names import column, quote, resolve
from tablelens.operators.joins import attach_constants
from tablelens.operators.quantiles import BROADCAST_GROUP_ROWS, approx_quantiles, exact_quantiles

METHODS = ("iqr", "zscore")


def _values(df: DataFrame, name: str, group: str | None = None) -> DataFrame:
    keys = [column(df, group).alias("_g")] if group else []
    rows = df.where(column(df, group).isNotNull()) if group else df
    return rows.where(not_missing(df, name)).select(*keys, present_double(df, name).alias("_v"))


def iqr_fences(df: DataFrame, name: str, threshold: float = 1.5, group: str | None = None, exact: bool = True) -> DataFrame:
    """q1, q3, iqr and the fences q1 - t*iqr, q3 + t*iqr (per group when given)."""
    by = ["_g"] if group else []
    values = _values(df, name, group)
    if exact:
        q = exact_quantiles(values, "_v", [0.25, 0.75], by=by, names=["q1", "q3"])
    else:
        q = approx_quantiles(values, "_v", [0.25, 0.75], by=by)
        q = q.select(*by, "n", F.col("q0").alias("q1"), F.col("q1").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        *by,
        "n",
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(threshold) * iqr).alias("lower_bound"),
        (F.col("q3") + F.lit(threshold) * iqr).alias("upper_bound"),
    )


def _attach_stats(df: DataFrame, stats: DataFrame, group: str | None) -> DataFrame:
    """Add each statistic as `_stat_<name>`, so that columns of the table may be called like it."""
    stats = stats.select(*[F.col(c).alias(c if c == "_g" else f"_stat_{c}") for c in stats.columns])
    if not group:
        return attach_constants(df, stats)
    key = resolve(df, group)
    keyed = stats.withColumnRenamed("_g", "_key")
    groups = keyed.count()
    side = F.broadcast(keyed) if groups <= BROADCAST_GROUP_ROWS else keyed
    return df.join(side, column(df, key) == F.col("_key"), "inner").drop("_key")


def iqr_outliers(df: DataFrame, name: str, threshold: float = 1.5, group: str | None = None, exact: bool = True, keep_stats: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose present value lies strictly outside the interquartile fences."""
    stats = iqr_fences(df, name, threshold, group, exact)
    kept = [c for c in ("q1", "q3", "lower_bound", "upper_bound") if c in keep_stats]
    joined = _attach_stats(df, stats.select(*(["_g"] if group else []), "q1", "q3", "lower_bound", "upper_bound"), group)
    v = present_double(df, name)
    out = joined.where(v.isNotNull() & ((v < F.col("_stat_lower_bound")) | (v > F.col("_stat_upper_bound"))))
    return out.select(*[F.col(quote(c)) for c in df.columns], *[F.col(f"_stat_{c}").alias(c) for c in kept])


def zscore_stats(df: DataFrame, name: str, threshold: float = 3.0, group: str | None = None) -> DataFrame:
    """Count, mean, standard deviation and the bounds they set (per group `_g` when given)."""
    v = present_double(df, name)
    rows = df.where(column(df, group).isNotNull()).groupBy(column(df, group).alias("_g")) if group else df
    stats = rows.agg(F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.count(v).alias("n"))
    return stats.select(
        *(["_g"] if group else []),
        "n",
        "mean",
        "std",
        (F.col("mean") - F.lit(threshold) * F.col("std")).alias("lower_bound"),
        (F.col("mean") + F.lit(threshold) * F.col("std")).alias("upper_bound"),
    )


def zscore_outliers(df: DataFrame, name: str, threshold: float = 3.0, score: str | None = "z", group: str | None = None) -> DataFrame:
    """Rows with |(x - mean) / std| > threshold, within their own group when given; none when std is 0 or undefined."""
    stats = zscore_stats(df, name, threshold, group).select(*(["_g"] if group else []), "mean", "std")
    v = present_double(df, name)
    z = F.try_divide(v - F.col("_stat_mean"), F.col("_stat_std"))
    joined = _attach_stats(df, stats, group).withColumn("_z", z)
    out = joined.where((F.col("_stat_std") > 0) & (F.abs(F.col("_z")) > threshold))
    extra = [F.col("_z").alias(score)] if score else []
    return out.select(*[F.col(quote(c)) for c in df.columns], *extra)


def detect_outliers(df: DataFrame, name: str, method: str = "iqr", threshold: float | None = None) -> DataFrame:
    """Outlier rows by `method` ("iqr" default threshold 1.5, "zscore" default 3)."""
    method = method.lower()
    if method == "iqr":
        return iqr_outliers(df, name, 1.5 if threshold is None else threshold)
    if method == "zscore":
        return zscore_outliers(df, name, 3.0 if threshold is None else threshold)
    raise ValueError(f"unknown method {method!r}; use one of {', '.join(METHODS)}")


def outlier_summary(df: DataFrame, name: str, iqr_threshold: float = 1.5, z_threshold: float = 3.0) -> DataFrame:
    """Fences, statistics and outlier counts of both methods, one row per method."""
    fences = iqr_fences(df, name, iqr_threshold)
    fences = fences.agg(*[F.max(c).alias(c) for c in ("q1", "q3", "iqr", "lower_bound", "upper_bound")])
    z = zscore_stats(df, name, z_threshold)
    v = present_double(df, name)
    counted = (
        attach_constants(
            attach_constants(df.select(v.alias("_v")), fences.select(F.col("lower_bound").alias("ilo"), F.col("upper_bound").alias("ihi"))),
            z.select("mean", "std"),
        )
        .agg(
            F.count_if((F.col("_v") < F.col("ilo")) | (F.col("_v") > F.col("ihi"))).alias("iqr_count"),
            F.count_if((F.col("std") > 0) & (F.abs(F.try_divide(F.col("_v") - F.col("mean"), F.col("std"))) > z_threshold)).alias("z_count"),
        )
    )
    row = attach_constants(attach_constants(fences, z.select(F.col("mean"), F.col("std"), F.col("lower_bound").alias("zlo"), F.col("upper_bound").alias("zhi"))), counted)
    null = F.lit(None).cast("double")
    iqr_row = F.struct(
        F.lit("iqr").alias("method"), F.lit(float(iqr_threshold)).alias("threshold"),
        F.col("q1").alias("q1"), F.col("q3").alias("q3"), F.col("iqr").alias("iqr"),
        null.alias("mean"), null.alias("std"),
        F.col("lower_bound").alias("lower_bound"), F.col("upper_bound").alias("upper_bound"),
        F.col("iqr_count").alias("outlier_count"),
    )
    z_row = F.struct(
        F.lit("zscore").alias("method"), F.lit(float(z_threshold)).alias("threshold"),
        null.alias("q1"), null.alias("q3"), null.alias("iqr"),
        F.col("mean").alias("mean"), F.col("std").alias("std"),
        F.col("zlo").alias("lower_bound"), F.col("zhi").alias("upper_bound"),
        F.col("z_count").alias("outlier_count"),
    )
    return row.select(F.inline(F.array(iqr_row, z_row)))
