"""Estimates stay within their stated error on the stored tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from tablelens.plans import sales
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def amounts(folder):
    values = pd.read_parquet(os.path.join(folder, "purchases.parquet"))["amount"]
    return np.sort(values.dropna().to_numpy())


def test_quartile_ranks(spark, folder):
    ordered = amounts(folder)
    n = len(ordered)
    got = {r["p"]: r["value"] for r in sales.approx_quartiles(spark, folder).collect()}
    assert sorted(got) == [0.25, 0.5, 0.75] and got[0.25] <= got[0.5] <= got[0.75]
    for p, value in got.items():
        assert value in set(ordered)
        at_most = np.searchsorted(ordered, value, side="right")
        at_least = n - np.searchsorted(ordered, value, side="left")
        assert at_most >= (p - 0.001) * n and at_least >= (1 - p - 0.001) * n


def test_outliers_follow_reported_quartiles(spark, folder):
    rows = sales.approx_outliers_iqr(spark, folder).collect()
    q1, q3 = rows[0]["q1"], rows[0]["q3"]
    low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    ordered = amounts(folder)
    assert len(rows) == int(np.sum(ordered < low) + np.sum(ordered > high))
    assert all(r["q1"] == q1 and r["q3"] == q3 for r in rows)


def test_distinct_estimates_within_ten_percent(spark, folder):
    frame = pd.read_parquet(os.path.join(folder, "purchases.parquet"))
    got = {r["column_name"]: r["approx_distinct"] for r in sales.approx_distinct_profile(spark, folder).collect()}
    for column in frame.columns:
        exact = frame[column].dropna().nunique()
        if exact == 0:
            assert got[column] == 0
        else:
            assert math.isclose(got[column], exact, rel_tol=0.10), column
