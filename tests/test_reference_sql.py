"""Every job that has reference SQL beside it returns the same rows as that SQL.

A job `name` in a module under tablelens.plans has its SQL in the
module constant `NAME_SQL`. Both run over the same tables, at the
smallest and the middle scale and on the table copies with odd rows.
"""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import tablelens.plans
from tests.compare import assert_same_rows, duckdb_over, spark_rows, sql_rows

# Jobs whose floating-point results come from long sums compare with a looser tolerance.
LOOSE = {"numeric_profile": 1e-6, "quality_report_columns": 1e-6, "correlation_matrix": 1e-7}


def _pairs():
    out = []
    for info in pkgutil.iter_modules(tablelens.plans.__path__):
        module = importlib.import_module(f"tablelens.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(module, name):
                    out.append(pytest.param(module, name, id=f"{info.name}.{name}"))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", _pairs())
def test_job_matches_sql(spark, module, name, scale):
    from tests.conftest import data_root

    folder = os.path.join(data_root(), scale)
    job = getattr(module, name)
    sql = getattr(module, f"{name.upper()}_SQL")
    got = spark_rows(job(spark, folder))
    want = sql_rows(duckdb_over(folder), sql)
    assert_same_rows(got, want, rel=LOOSE.get(name, 1e-9))
