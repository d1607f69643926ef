"""Statistics agree with pandas on random columns holding NULL and NaN."""

from __future__ import annotations

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablelens.operators import aggregate as agg
from tablelens.operators import quality

VALUES = st.one_of(st.none(), st.just(float("nan")), st.floats(-1e4, 1e4, allow_nan=False), st.integers(-20, 20).map(float))


def close(a, b) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not math.isnan(b) and math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(VALUES, VALUES), min_size=0, max_size=40))
def test_against_pandas(spark, pairs):
    df = spark.createDataFrame(pairs or [(None, None)], "x double, y double")
    frame = pd.DataFrame(pairs or [(None, None)], columns=["x", "y"], dtype=float)
    stats = agg.aggregate(df, "x").first()
    x = frame["x"]
    assert stats["count"] == x.count()
    assert close(stats["sum"], float(x.sum()))
    for name, want in [("mean", x.mean()), ("min", x.min()), ("max", x.max()), ("std", x.std()), ("median", x.median())]:
        assert close(stats[name], None if pd.isna(want) else float(want)), name
    assert stats["nunique"] == x.nunique()
    shape = {r["column_name"]: r for r in quality.numeric_profile(df).collect()}["x"]
    n = x.count()
    constant = n > 0 and x.min() == x.max()
    skew = 0.0 if constant and n >= 3 else (None if n < 3 else float(x.skew()))
    kurt = 0.0 if constant and n >= 4 else (None if n < 4 else float(x.kurt()))
    assert close(shape["skewness"], skew) and close(shape["kurtosis"], kurt)
    both = frame.dropna()
    corr = {(r["col_a"], r["col_b"]): r["corr"] for r in agg.correlation_matrix(df, ["x", "y"]).collect()}
    varies = len(both) >= 2 and both["x"].std() > 0 and both["y"].std() > 0
    assert close(corr[("x", "y")], float(both["x"].corr(both["y"])) if varies else None)
