"""Values and names that once broke an operator or lost data."""

from __future__ import annotations

import pytest

from tablelens.operators import aggregate, charts, outliers, quality, quantiles, rows
from tablelens.sources import files, uploads
from pyspark.sql import functions as F


def test_quotes_inside_a_field_are_text(spark):
    lines = ['1,5" pipe,7', '5" x, 6" y', '"a, ""b""",c', '"open,end', ",", '"x"y,z']
    want = [["1", '5" pipe', "7"], ['5" x', ' 6" y'], ['a, "b"', "c"], ['"open', "end"], ["", ""], ["xy", "z"]]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    assert [r["f"] for r in rows.select("i", uploads.split_fields(F.col("line")).alias("f")).orderBy("i").collect()] == want


def test_whole_numbers_beyond_bigint_are_kept(spark):
    text = spark.createDataFrame([("1", "9" * 20, "9" * 50, ".5")], "a string, b string, c string, d string")
    row = files.infer_and_cast(text).first()
    assert (row["a"], int(row["b"]), row["c"], row["d"]) == (1, int("9" * 20), "9" * 50, 0.5)


def test_shape_of_tiny_spreads(spark):
    """Three equal values and one apart have skewness 2 and kurtosis 4, whatever the scale."""
    row = quality.numeric_profile(spark.createDataFrame([(0.0,), (0.0,), (0.0,), (1e-120,)], "x double")).first()
    assert (row["skewness"], row["kurtosis"]) == (pytest.approx(2), pytest.approx(4))


def test_histogram_of_a_large_constant(spark):
    bins = charts.histogram(spark.createDataFrame([(1e17,)] * 3, "x double"), "x", 4).orderBy("bin").collect()
    assert [r["count"] for r in bins] == [0, 0, 0, 3]


def test_statistics_of_no_values(spark):
    empty = spark.createDataFrame([(None,)], "x double")
    assert tuple(charts.box_stats(empty, "x").first()) == (0, None, None, None, None, None, 0)
    present = empty.where("x IS NOT NULL")
    assert quantiles.exact_quantiles(present, "x", [0.5], always_bracket=True).first()["n"] == 0


def test_both_quantile_paths_are_equal(spark):
    values = spark.range(1000).select((F.rand(5) * 1000).alias("x"))
    probs = [0.1, 0.25, 0.333, 0.95]
    assert quantiles.exact_quantiles(values, "x", probs).first() == quantiles.exact_quantiles(values, "x", probs, always_bracket=True).first()


def test_outliers_of_tables_with_statistic_names(spark):
    rows = [(float(i % 7), 1.0, 2.0, 3.0, 4.0) for i in range(60)] + [(900.0, 1.0, 2.0, 3.0, 4.0)]
    table = spark.createDataFrame(rows, "x double, q1 double, lower_bound double, mean double, std double")
    assert [r["x"] for r in outliers.iqr_outliers(table, "x").collect()] == [900.0]
    assert [r["x"] for r in outliers.zscore_outliers(table, "x").collect()] == [900.0]


def test_a_statistic_needs_a_column(spark):
    with pytest.raises(aggregate.UnknownStatistic):
        aggregate.aggregate(spark.range(3), funcs=["mean"])


@pytest.mark.parametrize("key", ["n", "a.b", "median", "_v"])
def test_medians_by_a_key_of_any_name(spark, key):
    table = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), (None, 7.0)], ["key", "x"]).withColumnRenamed("key", key)
    got = aggregate.aggregate(table, "x", ["count", "median"], group_by=key)
    assert got.columns == [key, "count", "median"] and sorted(map(tuple, got.collect())) == [("a", 2, 2.0), ("b", 1, 5.0)]


def test_numeric_text_compares_by_value(spark):
    table = spark.createDataFrame([("10", "10"), ("9", "abc"), (None, "8"), ("nan", None)], "a string, b string")
    more = rows.Comparison("a", ">", 9)
    assert [r["a"] for r in rows.filter_rows(table, [more]).collect()] == ["10"]
    assert [r["a"] for r in rows.filter_rows(table, [rows.Comparison("a", ">", "9")]).collect()] == ["10"]
    assert {r["a"] for r in rows.filter_rows(table, [rows.Comparison("a", "!=", 9)]).collect()} == {"10", None, "nan"}
    mixed = rows.Comparison("b", ">", 9)
    assert [r["b"] for r in rows.filter_rows(table, [mixed]).collect()] == ["abc"]
    assert rows.filter_rows(table, [more, mixed]).count() == rows.filter_rows(table, [mixed, more]).count() == 0


def test_histogram_with_given_edges(spark):
    table = spark.createDataFrame([(v,) for v in (-1.0, 0.0, 1.0, 1.0, 5.0, 5.1, None)], "x double")
    assert [r["count"] for r in charts.histogram(table, "x", [0, 1, 2, 5]).orderBy("bin").collect()] == [1, 2, 1]
    with pytest.raises(ValueError):
        charts.histogram(table, "x", [1, 1])


@pytest.mark.parametrize("spelling,kind", charts.CHART_KINDS.items())
def test_every_chart_spelling(spark, spelling, kind):
    table = spark.createDataFrame([(2, 20.0), (1, 10.0), (1, 30.0)], "x int, y double")
    want = {
        "hist": [(1, 10.0, 20.0, 1), (2, 20.0, 30.0, 2)],
        "bar": [(1, 20.0), (2, 20.0)],
        "scatter": [(1.0, 10.0), (1.0, 30.0), (2.0, 20.0)],
        "line": [(1, 1, 10.0), (2, 1, 30.0), (3, 2, 20.0)],
        "box": [(3, 15.0, 20.0, 25.0, 10.0, 30.0, 0)],
        "pie": [(10.0, 1, 100 / 3), (20.0, 1, 100 / 3), (30.0, 1, 100 / 3)],
    }
    got = charts.chart_data(table, spelling.upper(), "y", "x", bins=2)
    assert sorted(map(tuple, got.collect())) == [pytest.approx(row) for row in want[kind]]


def test_name_mapping(spark):
    lines = [(1, 1, " Id,,Unit Price,"), (2, 1, "a,A "), (3, 1, "_C1,")]
    mapping, conflicts = uploads.name_mapping(uploads.parse_uploads(spark.createDataFrame(lines, uploads.LINE_SCHEMA)))
    assert sorted(map(tuple, mapping.collect())) == [(1, 1, " Id", "id"), (1, 2, "_c1", "_c1"), (1, 3, "Unit Price", "unit price"), (1, 4, "_c3", "_c3")]
    assert sorted(r["file_id"] for r in conflicts.collect()) == [2, 3]
