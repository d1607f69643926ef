"""Questions to all uploads at once, against plain Python over hand-made and stored files."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.operators import quantiles, upload_questions
from tablelens.plans import uploads as jobs
from tablelens.sources.tables import read_table
from tablelens.sources.uploads import parse_uploads
from tests.compare import assert_same_rows, normalise, spark_rows
from tests.conftest import data_root

NUMBER = re.compile(r"\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|inf|nan)\s*", re.IGNORECASE | re.ASCII)
FILES = {
    1: ["id,qty,price,note,day,ok", "a,10,1,x,2024-02-30,yes", "b,1e3,50, y ,31/12/2024,True", "c,9,1,,NA,false", "d,nan,1,,,", "e,inf,2,long,2024-01-01,TRUE,extra", "", "f,11"],
    2: [" OK ,DAY,note,Price,QTY,id", "true,2024-01-02,n,49.5, 12 ,z", "True,x,,60,12,q"],
    3: ["id,qty,price,note,day,ok"],
    4: ["id,qty,Qty,price", "1,20,30,1"],
    5: ["qty,price", "10,abc", "11,1"],
    6: ["qty,other", "10,1"],
    7: ["a", "1", "2", "3", "4", "1000", "nan", "inf"],
    8: ["a", "inf", "inf", "-inf", "1"],
}


@pytest.fixture(scope="module")
def parsed(spark):
    lines = [(file_id, n, line) for file_id, lines in FILES.items() for n, line in enumerate(lines, 1)]
    return parse_uploads(spark.createDataFrame(lines, "file_id long, line_no long, line string"))


def number(text):
    return float(text) if text is not None and NUMBER.fullmatch(text) else None


def records(parsed):
    """Kept records by file: normalised column names, and (line, values)."""
    heads = {r["file_id"]: [n.strip().lower() for n in r["header"]] for r in parsed.headers.collect()}
    kept = {file_id: [] for file_id in heads}
    for r in parsed.lines.where("kind = 'record'").collect():
        kept[r["file_id"]].append((r["line_no"], r["values"]))
    return heads, kept


def check_filter(parsed):
    heads, kept = records(parsed)
    rows, problems = [], []
    for file_id, names in heads.items():
        own = []
        for name in ("qty", "price"):
            if names.count(name) != 1:
                own.append((file_id, name, "more than one such column" if name in names else "no such column"))
            elif any(v[names.index(name)] is not None and number(v[names.index(name)]) is None for _, v in kept[file_id]):
                own.append((file_id, name, "not numeric"))
        problems += own
        for line_no, values in kept[file_id] if not own else ():
            qty, price = values[names.index("qty")], values[names.index("price")]
            if (number(qty) or 0) > 9 and number(price) is not None and number(price) <= 50:
                rows.append((file_id, line_no, qty, price))
    for conditions in (jobs.BULK_SALES, jobs.BULK_SALES[::-1]):
        got = upload_questions.filter_uploads(parsed, conditions)
        assert_same_rows(spark_rows(got[0].select("file_id", "line_no", "qty", "price")), normalise(rows))
        assert_same_rows(spark_rows(got[1]), normalise(problems))
    return rows


def test_filter(parsed):
    assert check_filter(parsed) == [(1, 2, "10", "1"), (1, 3, "1e3", "50"), (2, 2, " 12 ", "49.5")]


def day(text):
    for layout in ("%Y-%m-%d", "%d/%m/%Y"):
        try:
            return dt.datetime.strptime(text or "", layout).date() if len(text or "") == 10 else None
        except ValueError:
            pass


def check_combined(parsed):
    heads, kept = records(parsed)
    convert = {"id": str, "qty": number, "price": number, "note": str, "day": day, "ok": lambda v: {"true": True, "false": False}.get(v.lower()) if v in ("True", "TRUE", "true", "False", "FALSE", "false") else None}
    rows, lost, out = [], [], []
    for file_id, names in heads.items():
        if sorted(names) != sorted(convert):
            out.append((file_id, names))
            continue
        for line_no, values in kept[file_id]:
            text = dict(zip(names, values))
            typed = {name: None if text[name] is None else make(text[name]) for name, make in convert.items()}
            rows.append((file_id, line_no, *typed.values()))
            lost += [(file_id, line_no, name, text[name]) for name in convert if text[name] is not None and typed[name] is None]
    for got, want in zip(upload_questions.combine_uploads(parsed), (rows, lost, out)):
        assert_same_rows(spark_rows(got), normalise(want))


def test_combined(parsed):
    check_combined(parsed)


def check_profile(parsed):
    types = {(r["file_id"], r["position"]): r for r in upload_questions.column_types(parsed).collect()}
    heads, kept = records(parsed)
    assert types.keys() == {(file_id, i + 1) for file_id, names in heads.items() for i in range(len(names))}
    want = []
    for (file_id, position), column in types.items():
        values = [v[position - 1] for _, v in kept[file_id]]
        missing, stats = values.count(None), (None,) * 6
        if column["inferred_type"] in ("BIGINT", "DOUBLE"):
            read = [number(v) for v in values if v is not None]
            present = np.array([v for v in read if not math.isnan(v)])
            missing += len(read) - len(present)
            stats = (0, None, None, None, 0.0, 0)
            if len(present):
                with np.errstate(all="ignore"):
                    ordered = np.sort(present)
                    place = [p * (len(ordered) - 1) for p in (0.25, 0.75)]
                    q1, q3 = (ordered[int(at)] if at == int(at) or ordered[int(at)] == ordered[int(at) + 1] else ordered[int(at)] + (at % 1) * (ordered[int(at) + 1] - ordered[int(at)]) for at in place)
                    reach = 1.5 * (q3 - q1)
                    outliers = int(((present < q1 - reach) | (present > q3 + reach)).sum()) if np.isfinite([q1, q3]).all() else 0
                    stats = (len(present), float(present.mean()), float(present.min()), float(present.max()), float(present.sum()), outliers)
        want.append((file_id, position, column["column_name"], column["inferred_type"], missing, *stats))
    assert_same_rows(spark_rows(upload_questions.profile_columns(parsed)), normalise(want), rel=1e-6)


def test_profile(parsed):
    check_profile(parsed)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_uploads(spark, scale):
    lines = parse_uploads(read_table(spark, os.path.join(data_root(), scale), "upload_lines").select("file_id", "line_no", "line"))
    assert check_filter(lines)
    check_combined(lines)
    check_profile(lines)


@pytest.mark.parametrize("together", [0, quantiles.SHARED_GROUPS])
def test_only_large_groups_are_bracketed(spark, monkeypatch, together):
    monkeypatch.setattr(quantiles, "SMALL_GROUP_ROWS", 50)
    monkeypatch.setattr(quantiles, "SHARED_GROUPS", together)
    sizes = {"all": 400, "a": 7, "b": 1, "c": 51, "d": 50}
    rows = [(key, float((i * 37) % 101)) for key, size in sizes.items() for i in range(size)]
    table = spark.createDataFrame(rows, "g string, v double")
    got = quantiles.exact_quantiles(table, "v", [0.1, 0.75], by=["g"])
    want = [(key, size, *np.quantile([v for k, v in rows if k == key], [0.1, 0.75]).tolist()) for key, size in sizes.items()]
    assert_same_rows(spark_rows(got), normalise(want))
    assert quantiles.exact_quantiles(table.where(F.lit(False)), "v", [0.5], by=["g"]).count() == 0
