"""Uploaded CSV parsing checked against a brute-force parse with Python's csv module."""

from __future__ import annotations

import csv
import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tablelens.plans import uploads as jobs
from tablelens.sources.uploads import MISSING_TOKENS, parse_uploads
from tests.compare import assert_same_rows, normalise, spark_rows
from tests.conftest import data_root

INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
DEC = re.compile(r"^\s*[+-]?(?:[0-9]+\.?[0-9]*(?:[eE][+-]?[0-9]+)?|(?i:inf|nan))\s*$")
BOOL = {"True", "TRUE", "true", "False", "FALSE", "false"}


def brute_force(folder: str):
    """Parse every upload line in plain Python: headers, kept records, quarantined and blank lines."""
    lines = pd.read_parquet(os.path.join(folder, "upload_lines.parquet")).sort_values(["file_id", "line_no"])
    headers, records, quarantined, blanks = {}, [], Counter(), Counter()
    for file_id, line_no, line in lines.itertuples(index=False, name=None):
        fields = next(csv.reader([line])) if line != "" else []
        if line_no == 1:
            headers[file_id] = fields
    for file_id, line_no, line in lines.itertuples(index=False, name=None):
        if line_no == 1:
            continue
        if line == "":
            blanks[file_id] += 1
            continue
        fields = next(csv.reader([line]))
        width = len(headers[file_id])
        if len(fields) > width:
            quarantined[file_id] += 1
            continue
        values = [f if f not in MISSING_TOKENS else None for f in fields] + [None] * (width - len(fields))
        records.append((file_id, line_no, values))
    return headers, records, quarantined, blanks


def names_of(header):
    return [name if name != "" else f"_c{i}" for i, name in enumerate(header)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    folder = os.path.join(data_root(), request.param)
    return folder, brute_force(folder)


def test_records_match_csv_module(spark, case):
    folder, (headers, records, _, _) = case
    want = [
        (file_id, line_no, pos + 1, names_of(headers[file_id])[pos], value)
        for file_id, line_no, values in records
        for pos, value in enumerate(values)
    ]
    got = spark_rows(jobs.load_csv_records(spark, folder))
    assert_same_rows(got, normalise(want))


def test_profile_matches_brute_force(spark, case):
    folder, (headers, records, quarantined, blanks) = case
    listing = pd.read_parquet(os.path.join(folder, "data_files.parquet"))
    names = dict(zip(listing.file_id, listing.file_name))
    per_file = defaultdict(list)
    for file_id, _, values in records:
        per_file[file_id].append(tuple(values))
    want = []
    for file_id, header in headers.items():
        kept = per_file[file_id]
        missing = sum(v is None for r in kept for v in r)
        want.append((file_id, names.get(file_id), len(header), len(kept), quarantined[file_id], blanks[file_id], missing, len(kept) - len(set(kept))))
    got = spark_rows(jobs.profile_uploaded_files(spark, folder))
    assert_same_rows(got, normalise(want))


def infer(values):
    present = [v for v in values if v is not None]
    if not present:
        return "DOUBLE"
    if all(INT.match(v) for v in present):
        return "BIGINT"
    if all(DEC.match(v) for v in present):
        return "DOUBLE"
    if all(v in BOOL for v in present):
        return "BOOLEAN"
    return "STRING"


def test_types_and_quality_match_brute_force(spark, case):
    folder, (headers, records, _, _) = case
    columns = defaultdict(list)
    kept = Counter()
    for file_id, _, values in records:
        kept[file_id] += 1
        for pos, v in enumerate(values):
            columns[(file_id, pos)].append(v)
    want_types, issues = [], Counter()
    for file_id, header in headers.items():
        for pos, name in enumerate(names_of(header)):
            values = columns.get((file_id, pos), [])
            if not values:
                continue
            kind = infer(values)
            missing = sum(v is None for v in values)
            want_types.append((file_id, pos + 1, name, kind, missing))
            present = [v for v in values if v is not None]
            d = len({int(v) for v in present}) if kind == "BIGINT" else len({float(v) for v in present}) if kind == "DOUBLE" else None
            if missing > 0 or (d is not None and (d == 1 or (d < 5 and d < kept[file_id] / 2))):
                issues[file_id] += 1
    got_types = spark_rows(jobs.infer_csv_column_types(spark, folder))
    assert_same_rows(got_types, normalise(want_types))
    listing = pd.read_parquet(os.path.join(folder, "data_files.parquet"))
    names = dict(zip(listing.file_id, listing.file_name))
    want_scores = [
        (file_id, names.get(file_id), len(header), issues[file_id], 100 - 50 * issues[file_id] / len(header))
        for file_id, header in headers.items()
    ]
    assert_same_rows(spark_rows(jobs.file_quality_scores(spark, folder)), normalise(want_scores))


def test_numeric_casts(spark, case):
    folder, (_, records, _, _) = case
    by_file = defaultdict(list)
    for file_id, line_no, values in records:
        by_file[file_id].append((line_no, values[2] if len(values) > 2 else None))
    lenient, strict = [], []
    for file_id, cells in by_file.items():
        ok = all(v is None or DEC.match(v) for _, v in cells)
        for line_no, v in cells:
            num = float(v) if v is not None and DEC.match(v) else None
            lenient.append((file_id, line_no, v, num))
            if ok:
                strict.append((file_id, line_no, num))
    assert_same_rows(spark_rows(jobs.lenient_numeric_cast(spark, folder)), normalise(lenient))
    assert_same_rows(spark_rows(jobs.strict_numeric_cast(spark, folder)), normalise(strict))
    failing = {r[0] for r in spark_rows(jobs.strict_numeric_failures(spark, folder))}
    assert failing == {f for f, cells in by_file.items() if not all(v is None or DEC.match(v) for _, v in cells)}


def test_header_names(spark, case):
    folder, (headers, _, _, _) = case
    want = []
    for file_id, header in headers.items():
        normalised = [h.strip().lower() for h in header]
        counts = Counter(normalised)
        want += [(file_id, i + 1, h, n, counts[n] > 1) for i, (h, n) in enumerate(zip(header, normalised))]
    got = spark_rows(jobs.normalise_column_names(spark, folder))
    assert_same_rows(got, normalise(want))


def test_quoted_fields_and_padding(spark):
    # Made-up upload lines covering quoting, blank lines, short and long records.
    lines = spark.createDataFrame(
        [
            (1, 1, "id,note,,x"),
            (1, 2, '1,"a, b",z,'),
            (1, 3, ""),
            (1, 4, '2,"say ""hi""\nthere"'),
            (1, 5, "3,n/a,NA,1,extra"),
            (1, 6, ",,,"),
        ],
        "file_id bigint, line_no bigint, line string",
    )
    parsed = parse_uploads(lines)
    got = sorted(tuple(r) for r in parsed.records().collect())
    assert got == sorted(
        [
            (1, 2, 1, "id", "1"), (1, 2, 2, "note", "a, b"), (1, 2, 3, "_c2", "z"), (1, 2, 4, "x", None),
            (1, 4, 1, "id", "2"), (1, 4, 2, "note", 'say "hi"\nthere'), (1, 4, 3, "_c2", None), (1, 4, 4, "x", None),
            (1, 6, 1, "id", None), (1, 6, 2, "note", None), (1, 6, 3, "_c2", None), (1, 6, 4, "x", None),
        ]
    )
    assert [tuple(r)[:2] for r in parsed.quarantine().collect()] == [(1, 5)]
