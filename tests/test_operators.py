"""Operator behaviour on small tables built here, including the awkward cases.

The `gaps` table mixes NULL and NaN, a constant column, a two-valued
column and an all-NULL column; the three small sample tables are the
kind a user uploads (names and figures made up).
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tablelens.operators import aggregate as agg
from tablelens.operators import charts, derive, outliers, quality, rows

NAN = float("nan")


@pytest.fixture(scope="module")
def gaps(spark):
    return spark.createDataFrame(
        [
            (1, "a", 10.0, 7, 0, None),
            (2, "a", 11.0, 7, 1, None),
            (3, "b", 12.0, 7, 0, None),
            (4, "b", 13.0, 7, 1, None),
            (5, None, 14.0, 7, 0, None),
            (6, "b", 100.0, 7, 1, None),
            (7, "c", None, 7, 0, None),
            (8, "c", NAN, 7, 0, None),
        ],
        "id bigint, grp string, v double, flat bigint, bit bigint, blank double",
    )


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame(
        [("John Doe", 32, 75000), ("Jane Smith", 28, 85000), ("Mike Johnson", 45, 95000)],
        "name string, age bigint, salary bigint",
    )


@pytest.fixture(scope="module")
def staff(spark):
    return spark.createDataFrame(
        [
            (1, "Alice", 28, "HR", 50000, "2020-01-15"),
            (2, "Bob", 34, "Engineering", 75000, "2018-06-22"),
            (3, "Charlie", 45, "Management", 90000, "2016-11-05"),
            (4, "David", 23, "HR", 48000, "2021-03-10"),
            (5, "Eve", 38, "Engineering", 82000, "2019-08-14"),
        ],
        "id bigint, name string, age bigint, department string, salary bigint, join_date string",
    )


@pytest.fixture(scope="module")
def orders(spark):
    amounts = [250.50, 180.75, 300.00, 420.50, 195.25, 350.75, 275.00, 410.00, 200.50, 380.25]
    regions = ["West", "East", "West", "South", "East", "East", "North", "West", "South", "East"]
    return spark.createDataFrame(
        [(1001 + i, a, r) for i, (a, r) in enumerate(zip(amounts, regions))], "order_id bigint, amount double, region string"
    )


def as_dict(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_mean_and_max_salary(people):
    row = agg.aggregate(people, "salary", ["MEAN", "max"]).first()
    assert row["mean"] == 85000.0 and row["max"] == 95000


def test_rows_per_department(staff):
    counts = {r["department"]: r["rows"] for r in agg.count_rows(staff, "department").collect()}
    assert counts == {"Engineering": 2, "HR": 2, "Management": 1}


def test_unknown_statistic_is_an_error(people):
    with pytest.raises(agg.UnknownStatistic):
        agg.aggregate(people, "salary", ["mode"])


def test_summary_of_people(people):
    got = as_dict(agg.summary_statistics(people), "column_name")
    assert got["age"]["mean"] == 35 and got["age"]["max"] == 45 and got["age"]["min"] == 28 and got["age"]["sum"] == 105 and got["age"]["count"] == 3
    assert got["salary"]["sum"] == 255000 and set(got) == {"age", "salary"}


def test_missing_counts(gaps):
    got = {r["column_name"]: r["missing_count"] for r in quality.missing_values(gaps).collect()}
    assert got == {"id": 0, "grp": 1, "v": 2, "flat": 0, "bit": 0, "blank": 8}


def test_comparison_rules(gaps):
    above = rows.filter_rows(gaps, [rows.Comparison("v", ">", 13)])
    assert sorted(r["id"] for r in above.collect()) == [5, 6]
    not_ten = rows.filter_rows(gaps, [rows.Comparison("V ", "!=", 10)])
    assert sorted(r["id"] for r in not_ten.collect()) == [2, 3, 4, 5, 6, 7, 8]


def test_grouped_sum_drops_null_key(gaps):
    got = {r["grp"]: r["sum"] for r in agg.aggregate(gaps, "v", ["sum"], group_by="grp").collect()}
    assert got == {"a": 21.0, "b": 125.0, "c": 0.0}


def test_iqr_outliers(gaps):
    fences = outliers.iqr_fences(gaps, "v").first()
    assert (fences["q1"], fences["q3"], fences["lower_bound"], fences["upper_bound"]) == (11.25, 13.75, 7.5, 17.5)
    assert [r["id"] for r in outliers.iqr_outliers(gaps, "v").collect()] == [6]


def test_zscore_outliers(gaps):
    at_15 = outliers.zscore_outliers(gaps, "v", 1.5).collect()
    assert [r["id"] for r in at_15] == [6]
    assert math.isclose(at_15[0]["z"], 2.039662, rel_tol=1e-6)
    assert outliers.zscore_outliers(gaps, "v", 3.0).count() == 0
    assert outliers.zscore_outliers(gaps, "flat", 1.0).count() == 0


def test_box_whiskers(gaps):
    box = charts.box_stats(gaps, "v").first()
    assert (box["lower_whisker"], box["upper_whisker"], box["outliers"]) == (10.0, 14.0, 1)


def test_constant_column_shape_and_correlation(gaps):
    profile = as_dict(quality.numeric_profile(gaps), "column_name")
    assert profile["flat"]["skewness"] == 0.0 and profile["flat"]["kurtosis"] == 0.0
    corr = {(r["col_a"], r["col_b"]): r["corr"] for r in agg.correlation_matrix(gaps, ["v", "flat"]).collect()}
    assert corr[("v", "flat")] is None and corr[("flat", "flat")] is None


def test_issues_and_score(gaps):
    issues = {(r["column_name"], r["issue"]) for r in quality.quality_issues(gaps).collect()}
    assert issues == {
        ("grp", "missing"),
        ("v", "missing"),
        ("flat", "constant"),
        ("bit", "low_cardinality"),
        ("blank", "missing"),
        ("blank", "low_cardinality"),
    }
    report = quality.quality_report_table(gaps).first()
    assert math.isclose(report["quality_score"], 100 - 50 * 5 / 6)


def test_duplicates_treat_nan_as_missing(gaps):
    no_id = gaps.drop("id")
    assert quality.duplicate_rows(no_id).first()["duplicate_rows"] == 1


def test_employee_profile(staff):
    profile = as_dict(quality.numeric_profile(staff), "column_name")["salary"]
    assert profile["mean"] == 69000 and profile["median"] == 75000
    assert math.isclose(profile["std"], 19026.297590, rel_tol=1e-9)
    assert math.isclose(profile["skewness"], -0.268965, rel_tol=1e-5)
    assert math.isclose(profile["kurtosis"], -2.761874, rel_tol=1e-6)


def test_deviation_per_department(staff):
    got = {r["department"]: r["std"] for r in agg.aggregate(staff, "salary", ["std"], group_by="department").collect()}
    assert math.isclose(got["Engineering"], 4949.747468, rel_tol=1e-9) and math.isclose(got["HR"], 1414.213562, rel_tol=1e-9)
    assert got["Management"] is None


def test_age_salary_correlation(staff):
    corr = {(r["col_a"], r["col_b"]): r["corr"] for r in agg.correlation_matrix(staff, ["age", "salary", "name"]).collect()}
    assert math.isclose(corr[("age", "salary")], 0.963814, rel_tol=1e-6) and len(corr) == 4


def test_age_histogram(people):
    bins = charts.auto_histogram(people, "age").orderBy("bin").collect()
    assert [b["count"] for b in bins] == [2, 0, 1] and bins[0]["lower"] == 28 and bins[-1]["upper"] == 45


def test_sales_pie_and_quartiles(orders):
    shares = {r["region"]: r["total_amount"] for r in charts.group_shares(orders, "amount", "region").collect()}
    assert shares == {"East": 1107.0, "North": 275.0, "South": 621.0, "West": 960.5}
    box = charts.box_stats(orders, "amount").first()
    assert (box["q1"], box["median"], box["q3"]) == (213.0, 287.5, 372.875)
    counts = [b["count"] for b in charts.histogram(orders, "amount", 5).orderBy("bin").collect()]
    assert counts == [3, 2, 1, 1, 3]


def test_negative_slice_fails(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", -1.0)], "k string, v double")
    with pytest.raises(Exception, match="negative pie slice"):
        charts.group_shares(df, "v", "k").collect()


def test_constant_histogram_widens(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    bins = charts.histogram(df, "v", 2).orderBy("bin").collect()
    assert [(b["lower"], b["upper"], b["count"]) for b in bins] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_tiny_tables(spark):
    for n in range(5):
        df = spark.createDataFrame([(float(i),) for i in range(n)], "v double")
        row = agg.aggregate(df, "v").first()
        assert row["count"] == n and row["sum"] == sum(range(n))
        assert (row["std"] is None) == (n < 2) and (row["median"] is None) == (n == 0)
        shape = quality.numeric_profile(df).first()
        assert (shape["skewness"] is None) == (n < 3) and (shape["kurtosis"] is None) == (n < 4)


def test_number_rows_is_a_total_order(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id")).repartition(7)
    numbered = rows.number_rows(df, [F.col("k").desc(), F.col("id")], "pos").collect()
    expected = sorted(((r["k"], r["id"]) for r in numbered), key=lambda t: (-t[0], t[1]))
    assert [(r["k"], r["id"]) for r in sorted(numbered, key=lambda r: r["pos"])] == expected
    assert sorted(r["pos"] for r in numbered) == list(range(1, 5001))


def test_sort_puts_missing_last(gaps):
    keys = rows.sort_rows(gaps, ["v"], "desc", tie_breakers=["id"])
    assert [r["id"] for r in rows.number_rows(gaps, keys).orderBy("position").collect()] == [6, 5, 4, 3, 2, 1, 7, 8]
    with pytest.raises(ValueError):
        rows.sort_rows(gaps, ["v"], "sideways")


def test_derivations_see_earlier_results(people):
    out = derive.derive(people, ["salary / 1000 as k", "k * 2 AS salary", ("age", "age + 1")])
    assert out.columns == ["name", "age", "salary", "k"]
    first = out.where(F.col("name") == "John Doe").first()
    assert first["salary"] == 150.0 and first["age"] == 33


def test_spreadsheet_arithmetic(spark):
    df = spark.createDataFrame([(-7.0, 3.0), (7.0, -3.0), (1.0, 0.0)], "a double, b double")
    got = df.select(
        derive.floor_divide("a", "b").alias("q"), derive.floor_mod(F.col("a"), F.col("b")).alias("m"), derive.safe_divide(F.col("a"), F.col("b")).alias("d")
    ).collect()
    assert [(r["q"], r["m"]) for r in got[:2]] == [(-3, 2.0), (-3, -2.0)] and got[2]["d"] is None


def test_names_resolve_loosely_and_keep_spelling(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "` Salary ` double, `a.b` double")
    assert agg.aggregate(df, "salary", ["max"]).first()["max"] == 1.0
    assert quality.first_rows(df, [F.lit(1)], 1, ["A.B"]).columns == ["row_position", "a.b"]
    with pytest.raises(KeyError, match="available columns"):
        agg.aggregate(df, "wage")


def test_chart_spellings(orders):
    for spelling in ["Bar Chart", "PIE", "box plot", "histogram"]:
        assert charts.chart_data(orders, spelling, "amount", group_by="region" if spelling != "histogram" else None).count() > 0
    with pytest.raises(ValueError):
        charts.chart_data(orders, "radar", "amount")
    with pytest.raises(ValueError):
        charts.chart_data(orders, "scatter", "amount")


def test_numeric_text_conversions(spark):
    # Made-up text columns: clean numbers, and numbers mixed with words and suffixed values.
    df = spark.createDataFrame([(1, "9", "9"), (2, "10", "abc"), (3, "1e3", "1d")], "id bigint, clean string, mixed string")
    assert rows.convert_if_numeric(df, "clean").schema["clean"].dataType.typeName() == "double"
    assert rows.convert_if_numeric(df, "mixed").schema["mixed"].dataType.typeName() == "string"
    assert outliers.iqr_fences(df, "clean").first()["n"] == 3
    with pytest.raises(Exception, match="mixed"):
        outliers.iqr_outliers(df, "mixed").collect()
    kept = rows.coerce_and_filter(df, "mixed", ">", 5).collect()
    assert [(r["id"], r["mixed"]) for r in kept] == [(1, 9.0)]
