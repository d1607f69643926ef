"""Exact quantiles by bracketing agree with NumPy's linear interpolation.

The bracket sizes are shrunk so that small inputs go through every
step: approximate brackets, widening of brackets that miss, splitting of
brackets that are too wide, and the final pick.
"""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablelens.operators import charts, quantiles

PROBS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]


@pytest.fixture
def tight(monkeypatch):
    monkeypatch.setattr(quantiles, "ACCURACY", 20)
    monkeypatch.setattr(quantiles, "BRACKET_LIMIT", 8)
    monkeypatch.setattr(quantiles, "SPLIT_GRID", 8)


def expected(values):
    return [float(np.quantile(np.array(values, dtype=float), p, method="linear")) for p in PROBS]


def run(spark, groups: dict[str, list[float]], always_bracket=True):
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double")
    out = quantiles.exact_quantiles(df, "v", PROBS, by=["g"], always_bracket=always_bracket).collect()
    return {r["g"]: ([r[f"q{i}"] for i in range(len(PROBS))], r["n"]) for r in out}


def check(got, groups):
    assert set(got) == set(groups)
    for g, values in groups.items():
        qs, n = got[g]
        assert n == len(values)
        np.testing.assert_allclose(qs, expected(values), rtol=1e-12, atol=1e-12)


def test_hot_group_with_ties(spark, tight):
    rng = np.random.default_rng(7)
    hot = list(np.round(rng.lognormal(3, 1, 3000), 1)) + [5.0] * 800
    groups = {"hot": hot, "small": [1.0, 2.0, 2.0, 9.0], "one": [4.0], "flat": [3.0] * 50}
    check(run(spark, groups), groups)


def test_small_groups_use_percentile(spark):
    groups = {"a": [1.0, 5.0, 2.0], "b": [7.0]}
    check(run(spark, groups, always_bracket=False), groups)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.dictionaries(
        st.sampled_from(["x", "y", "z"]),
        st.lists(st.one_of(st.integers(-50, 50).map(float), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=120),
        min_size=1,
    )
)
def test_random_groups(spark, tight, groups):
    check(run(spark, groups), groups)


def test_global_quantiles(spark, tight):
    values = [float(v) for v in np.random.default_rng(3).normal(0, 10, 2000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    row = quantiles.exact_quantiles(df, "v", PROBS, always_bracket=True).first()
    np.testing.assert_allclose([row[f"q{i}"] for i in range(len(PROBS))], expected(values), rtol=1e-12)


def test_approximate_rank_error(spark):
    values = np.random.default_rng(5).exponential(10, 20000)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    row = quantiles.approx_quantiles(df, "v", [0.25, 0.5, 0.75], accuracy=1000).first()
    ordered = np.sort(values)
    for i, p in enumerate([0.25, 0.5, 0.75]):
        rank = np.searchsorted(ordered, row[f"q{i}"], side="right")
        assert abs(rank - p * len(values)) <= len(values) / 1000 + 1


def test_large_state_path(spark, tight, monkeypatch):
    # Force the paths taken when per-group state is too large to collect or broadcast.
    monkeypatch.setattr(quantiles, "KEEP_VALUES", 0)
    monkeypatch.setattr(quantiles, "BROADCAST_VALUES", 0)
    rng = np.random.default_rng(11)
    groups = {"a": [float(v) for v in np.round(rng.normal(0, 5, 600), 1)], "b": [2.0] * 30 + [1.0, 3.0]}
    check(run(spark, groups), groups)


def _reads(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Range (")


def test_groups_of_any_size_share_one_read(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SMALL_GROUP_ROWS", 50)
    # Keys made up for the test; the second and third are not valid UTF-8, and the last group has no key.
    key = F.expr("CASE WHEN id < 150 THEN 'a' WHEN id < 180 THEN CAST(X'FF' AS STRING) WHEN id < 200 THEN CAST(X'FE' AS STRING) END")
    table = spark.range(210).select(key.alias("g"), F.col("id").cast("double").alias("v"))
    medians = quantiles.exact_quantiles(table.where("g IS NOT NULL"), "v", [0.5], by=["g"])
    boxes = charts.box_stats(table, "v", "g")
    assert _reads(medians) == 1  # not one for large groups and one for small ones
    assert _reads(boxes) == 1  # the quartiles are not computed again
    want = [("61", 150, 74.5), ("FE", 20, 189.5), ("FF", 30, 164.5)]
    for found, median in ((medians, "q0"), (boxes, "median")):
        assert sorted(tuple(r) for r in found.select(F.hex(F.col("g").cast("binary")), "n", median).collect()) == want


def test_grouped_box_stats_of_odd_rows(spark):
    rows = [("a", 1.0), ("a", 1.0), ("a", float("nan")), ("a", None), (None, 5.0), ("", 2.0), ("b", None)]
    table = spark.createDataFrame(rows, "g string, v double")
    assert sorted(tuple(r) for r in charts.box_stats(table, "v", "g").collect()) == [("", 1, 2.0, 2.0, 2.0, 2.0, 2.0, 0), ("a", 2, 1.0, 1.0, 1.0, 1.0, 1.0, 0)]
    assert charts.box_stats(table.where("g = 'b'"), "v", "g").count() == 0
