"""Derived columns: names of expressions and statistics of whole columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablelens.operators.derive import derive, statistic


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([(1.5, "a"), (2.5, "b"), (None, "c")], "a double, `b c` string")


@pytest.mark.parametrize("operation", ["cast(a as int)", "a", "a + 1", "CAST(a AS double) + 1"])
def test_expressions_without_a_name_are_refused(table, operation):
    with pytest.raises(ValueError, match="AS name"):
        derive(table, [operation])


def test_names_of_expressions(table):
    out = derive(table, ["cast(a as int) AS whole", "a * 2\nas `b c`", "1 AS col1", ("a", "a + 1")])
    assert out.columns == ["a", "b c", "whole", "col1"]
    assert out.first() == (2.5, 3.0, 1, 1)


def test_statistics_of_columns_derived_before(table):
    out = derive(table, ["a * 10 AS b", ("gap", lambda t: F.col("b") - statistic(t, "avg(b)")), ("share", lambda t: F.col("b") / statistic(t, "sum(b)"))])
    assert [tuple(r) for r in out.select("gap", "share").collect()] == [(-5.0, 0.375), (5.0, 0.625), (None, None)]
    assert derive(table.limit(0), [("gap", lambda t: F.col("a") - statistic(t, "avg(a)"))]).count() == 0
