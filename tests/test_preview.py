"""Previews follow stored order: file order, then row order within the file."""

from __future__ import annotations

import os

import duckdb
import pytest

from tablelens.plans import staff
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_preview_and_examples_follow_file_rows(spark, scale):
    path = os.path.join(data_root(), scale, "employees.parquet")
    stored = duckdb.sql(f"SELECT * FROM read_parquet('{path}', file_row_number=true) ORDER BY file_row_number LIMIT 5").df()
    preview = [tuple(r) for r in staff.preview_rows(spark, os.path.dirname(path)).orderBy("row_position").collect()]
    assert [p[0] for p in preview] == list(range(1, len(stored) + 1))
    assert [p[3] for p in preview] == list(stored["emp_id"]) and [p[2] for p in preview] == list(stored["name"])
    examples = {(r["column_name"], r["row_position"]): r["value"] for r in staff.example_values(spark, os.path.dirname(path)).collect()}
    assert len(examples) == 5 * 8
    assert [examples[("emp_id", i + 1)] for i in range(len(stored))] == [str(v) for v in stored["emp_id"]]
