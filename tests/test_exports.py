"""Replacing CSV exports and decoding workbooks; texts and workbooks are made up for the test."""

from __future__ import annotations

import io
import os
import zipfile

import pytest

from tablelens.sources import files, sinks, workbooks
from tests.compare import assert_same_rows, spark_rows

TEXTS = ["a,b", ' "q" ', 'q"', "back\\slash", '\\"', "two\nlines", "cr\rlf\r\nend", " spaces ", "é中\U0001f600", "#x", "\t", "plain", None, "-", "a\\", "'"]


def test_exports_are_replaced_only_when_told(spark, scratch):
    path = os.path.join(scratch, "export")
    rows = [(i, text, i / 3, i % 2 == 0) for i, text in enumerate(TEXTS)] + [(3, "a,b", None, None)] * 2
    table = spark.createDataFrame(rows, "id long, `my text` string, x double, ok boolean")
    sinks.export_csv(table, path)
    assert_same_rows(spark_rows(sinks.load_export(spark, path)), spark_rows(table))
    with pytest.raises(sinks.ExportExists):
        sinks.export_csv(table.limit(1), path)
    assert sinks.load_export(spark, path).count() == len(rows)
    sinks.export_csv(table.where("id > 5"), path, replace=True)
    assert_same_rows(spark_rows(sinks.load_export(spark, path)), spark_rows(table.where("id > 5")))
    # A write that stops halfway leaves parts, but no new version.
    sinks.write_csv(table.limit(1), f"{path}/version-stopped")
    assert sinks.load_export(spark, path).count() == table.where("id > 5").count()
    with pytest.raises(sinks.ExportExists):
        sinks.export_csv(table, scratch, replace=True)
    with pytest.raises(FileNotFoundError):
        sinks.load_export(spark, os.path.join(scratch, "none"))


M, R = "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheet: str, styles: str = "", shared: str = "") -> bytes:
    """A workbook with prefixed names, whose second sheet comes first in the archive."""
    link = '<Relationship Id="{}" Type="' + R + '/{}" Target="{}"/>'
    parts = {
        "_rels/.rels": "<Relationships>" + link.format("r", "officeDocument", "/xl/book.xml") + "</Relationships>",
        "xl/_rels/book.xml.rels": "<Relationships>" + link.format("s2", "worksheet", "two.xml") + link.format("s1", "worksheet", "/xl/one.xml") + link.format("t", "styles", "st.xml") + link.format("u", "sharedStrings", "sh.xml") + "</Relationships>",
        "xl/book.xml": f'<x:workbook xmlns:x="{M}" xmlns:r="{R}"><x:sheets><x:sheet name="a" r:id="s1"/><x:sheet name="b" state="hidden" r:id="s2"/></x:sheets></x:workbook>',
        "xl/two.xml": f'<worksheet xmlns="{M}"><sheetData><row><c><v>7</v></c></row></sheetData></worksheet>',
        "xl/one.xml": f'<worksheet xmlns="{M}"><cols/><sheetData>{sheet}</sheetData></worksheet>',
        "xl/st.xml": f'<styleSheet xmlns="{M}"><numFmts>{styles}</numFmts><cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
        "xl/sh.xml": f'<sst xmlns="{M}">{shared}</sst>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        for path, text in parts.items():
            book.writestr(path, text)
    return out.getvalue()


SHEET = """<row r="2"><c r="B2" t="s"><v>1</v></c><c t="s"><v>0</v></c><c r="E2" s="1"/></row>
<row><c s="1"><v>45292.5</v></c><c s="2"><v>1</v></c><c s="3"><f>1+1</f><v>2</v></c><c t="str"><f>A1</f><v> x </v></c><c t="e"><v>#N/A</v></c><c t="b" s="1"><v>1</v></c></row>
<row r="9"/><row><c t="inlineStr"><is><r><t>a</t></r><r><rPr/><t xml:space="preserve"> b</t></r><rPh sb="0" eb="1"><t>no</t></rPh></is></c></row>"""
FORMATS = """<numFmt numFmtId="164" formatCode="[h]:00"/><numFmt numFmtId="165" formatCode="[Red]&quot;days&quot;0\\d[$-409]"/>"""
SHARED = "<si><t/></si><si><t> one </t><phoneticPr/><rPh><t>no</t></rPh></si>"


def test_workbook_cells(spark):
    good = workbook(SHEET, FORMATS, SHARED)
    late = workbook(SHEET + "<row><c t='s'><v>99</v></c></row>", FORMATS, SHARED)
    rows = [(1, "a.xlsx", good), (2, "cut.xlsx", good[:-30]), (3, "text.xlsx", b"a,b\n"), (4, "late.xlsx", late), (5, None, None)]
    cells, unreadable = workbooks.workbook_cells(spark.createDataFrame(rows, "workbook_id long, path string, content binary"))
    want = [
        (0, 1, 1, "s", None, " one "), (0, 1, 2, "s", None, ""), (0, 2, 0, "n", "date", "45292.5"), (0, 2, 1, "n", "date", "1"), (0, 2, 2, "n", None, "2"),
        (0, 2, 3, "str", None, " x "), (0, 2, 4, "e", None, "#N/A"), (0, 2, 5, "b", None, "1"), (0, 9, 0, "inlineStr", None, "a b"), (1, 0, 0, "n", None, "7"),
    ]
    assert sorted(map(tuple, cells.collect()), key=str) == sorted(((1, "a.xlsx", *cell) for cell in want), key=str)
    assert sorted((r["workbook_id"], r["path"]) for r in unreadable.collect()) == [(2, "cut.xlsx"), (3, "text.xlsx"), (4, "late.xlsx"), (5, None)]


def test_workbook_keeps_empty_and_repeated_columns(spark, scratch):
    text = lambda *names: "".join(f'<c t="inlineStr"><is><t>{name}</t></is></c>' if name else "<c/>" for name in names)
    with open(os.path.join(scratch, "b.xlsx"), "wb") as f:
        f.write(workbook(f"<row>{text('a', 'A', 'none', None)}</row><row><c><v>1</v></c><c><v>2</v></c><c/><c><v>3</v></c></row>"))
    table = files.load_table(spark, os.path.join(scratch, "b.xlsx"))
    assert table.columns == ["a0", "A1", "none", "_c3"] and list(map(tuple, table.collect())) == [(1.0, 2.0, None, 3.0)]
