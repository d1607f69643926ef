"""Physical plans: pushdown, top-k, no cartesian products, scans independent of width."""

from __future__ import annotations

import importlib
import os
import pkgutil
import re

import pytest
from pyspark.sql import functions as F

import tablelens.plans
from tablelens.operators import quality
from tablelens.plans import sales
from tests.conftest import data_root

# Jobs that write outputs or run streams are planned by their own tests.
WRITERS = {"sort_rows", "derive_and_save_csv", "ingest_request_log", "incremental_file_ingest"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark):
    plan = plan_of(sales.filter_rows(spark, os.path.join(data_root(), "sf0.001")))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "IsNotNull(amount)" in pushed and "GreaterThanOrEqual(amount,100.0)" in pushed


def test_top_k_does_not_sort_everything(spark):
    plan = plan_of(sales.top_rows(spark, os.path.join(data_root(), "sf0.001")))
    assert "TakeOrderedAndProject" in plan and "Exchange rangepartitioning" not in plan


def _jobs():
    for info in pkgutil.iter_modules(tablelens.plans.__path__):
        module = importlib.import_module(f"tablelens.plans.{info.name}")
        for name in dir(module):
            job = getattr(module, name)
            if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = job.__code__
                if code.co_argcount >= 2 and code.co_varnames[:2] == ("spark", "folder") and name not in WRITERS:
                    yield pytest.param(job, id=f"{info.name}.{name}")


@pytest.mark.parametrize("job", list(_jobs()))
def test_no_cartesian_products(spark, job):
    plan = plan_of(job(spark, os.path.join(data_root(), "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_do_not_grow_with_width(spark):
    narrow = spark.range(100).select(F.col("id"), (F.col("id") % 7).cast("double").alias("a"))
    wide = spark.range(100).select(F.col("id"), *[(F.col("id") % (i + 2)).cast("double").alias(f"c{i}") for i in range(12)])
    scans = [len(re.findall(r"Range \(", plan_of(quality.quality_report_table(df)))) for df in (narrow, wide)]
    assert scans[0] == scans[1]


def _single_partition_windows(plan: str) -> list[str]:
    """For each window fed by a single-partition exchange, the operator below that exchange."""
    lines = plan.split("\n")
    found = []
    for i, line in enumerate(lines):
        if "Window [" not in line:
            continue
        for j in range(i + 1, len(lines)):
            below = lines[j]
            if "Exchange" in below:
                if "SinglePartition" in below:
                    found.append(lines[j + 1].strip() if j + 1 < len(lines) else "")
                break
            if "TakeOrderedAndProject" in below or "GlobalLimit" in below:
                break
    return found


@pytest.mark.parametrize("job", list(_jobs()))
def test_unpartitioned_windows_only_see_bounded_input(spark, job):
    plan = plan_of(job(spark, os.path.join(data_root(), "sf0.001")))
    for child in _single_partition_windows(plan):
        # Allowed: per-partition row counts (one row per partition) or an aggregate over them.
        assert "_part" in child, child
