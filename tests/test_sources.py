"""Readers and writers: CSV round trip, workbooks built here, folder listing."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from tablelens.sources import catalog, sinks, workbooks


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up rows with quotes, commas, line breaks, padding, empty text and NaN.
    df = spark.createDataFrame(
        [(1, 'say "hi", then\nleave', "  padded  ", float("nan"), dt.datetime(2024, 1, 2, 3, 4, 5, 123456)), (2, "", None, None, None)],
        "id bigint, note string, pad string, v double, t timestamp_ntz",
    )
    target = os.path.join(scratch, "out")
    sinks.write_csv(df, target)
    back = sinks.read_csv_back(spark, target, df.schema)
    got = {r["id"]: tuple(r) for r in back.collect()}
    assert got[1][1:3] == ('say "hi", then\nleave', "  padded  ") and got[1][4] == dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    assert str(got[1][3]) == "nan" and got[2][1:] == ("", None, None, None)
    with pytest.raises(Exception, match="(?i)already exists"):
        sinks.write_csv(df, target)


def xlsx_bytes() -> bytes:
    """A two-sheet workbook with shared and inline strings, numbers, booleans, a date cell and a gap."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheet1 = (
        f'<worksheet xmlns="{main}"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>label</t></is></c><c r="C1" t="s"><v>1</v></c><c r="D1" t="s"><v>2</v></c></row>'
        '<row r="2"><c r="A2"><v>1</v></c><c r="B2" t="s"><v>3</v></c><c r="C2" s="1"><v>45292.5</v></c><c r="D2" t="b"><v>1</v></c></row>'
        '<row r="3"><c r="A3"><v>2.5</v></c><c r="D3" t="b"><v>0</v></c></row>'
        "</sheetData></worksheet>"
    )
    sheet2 = f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1"><v>9</v></c></row></sheetData></worksheet>'
    book = (
        f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
        '<sheet name="one" sheetId="1" r:id="rId1"/><sheet name="two" sheetId="2" r:id="rId2"/></sheets></workbook>'
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="ws"/><Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="ws"/>'
        "</Relationships>"
    )
    shared = f'<sst xmlns="{main}"><si><t>id</t></si><si><t>day</t></si><si><t>ok</t></si><si><t> Zürich </t></si></sst>'
    styles = f'<styleSheet xmlns="{main}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet1)
        z.writestr("xl/worksheets/sheet2.xml", sheet2)
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/styles.xml", styles)
    return buffer.getvalue()


def test_xlsx_files_decode_to_typed_cells(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    for name in ("a.xlsx", "b.xlsx"):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(xlsx_bytes())
    cells = workbooks.read_xlsx_cells(spark, folder)
    assert cells.where(F.col("sheet_index") == 1).count() == 2
    typed = workbooks.typed_cells(cells).where(F.col("row_index") == 1).orderBy("col_index").collect()
    assert len(typed) == 8
    first = [r for r in typed if r["file_id"] == typed[0]["file_id"]]
    assert [r["column_name"] for r in first] == ["id", "label", "day", "ok"]
    assert first[0]["value_number"] == 1.0 and first[1]["value_text"] == " Zürich "
    assert first[2]["value_time"] == dt.datetime(2024, 1, 1, 12, 0) and first[3]["value_bool"] is True


def test_folder_listing_reads_names_not_content(spark, scratch):
    for name in ("sales.csv", "SALES.CSV", "book.xlsx", "notes.txt"):
        with open(os.path.join(scratch, name), "w") as f:
            f.write("a,b\n1,2\n")
    os.makedirs(os.path.join(scratch, "archive"))
    with open(os.path.join(scratch, "archive", "old.csv"), "w") as f:
        f.write("a\n1\n")
    listing = catalog.list_folder(spark, scratch)
    assert "content" not in listing.columns
    listed = {r["file_name"] for r in catalog.list_data_files(listing).collect()}
    assert listed == {"sales.csv", "book.xlsx"}
    status = {r["file_name"]: r["status"] for r in catalog.classify_files(listing).collect()}
    assert status["notes.txt"] == "unsupported" and status["sales.csv"] == "ok"
    as_uri = catalog.list_folder(spark, "file://" + scratch, recursive=True)
    paths = {r["path"] for r in as_uri.collect()}
    assert "data/sales.csv" in paths and "data/archive/old.csv" in paths


def test_load_table_by_suffix(spark, scratch):
    from tablelens.sources import files

    # A made-up messy upload: missing tokens, numeric text, a quoted line break, a blank line.
    text = 'id,qty,price,note,ok\n1,3,1.5,"a, b",True\n2,NA,1e3,"two\nlines",false\n\n3,4,N/A,plain,TRUE\n'
    with open(os.path.join(scratch, "messy.csv"), "w") as f:
        f.write(text)
    df = files.load_table(spark, os.path.join(scratch, "messy.csv"))
    assert [t for _, t in df.dtypes] == ["bigint", "bigint", "double", "string", "boolean"]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, 3, 1.5, "a, b", True), (2, None, 1000.0, "two\nlines", False), (3, 4, None, "plain", True)]
    with open(os.path.join(scratch, "book.xlsx"), "wb") as f:
        f.write(xlsx_bytes())
    book = files.load_table(spark, os.path.join(scratch, "book.xlsx"))
    assert book.columns == ["id", "label", "day", "ok"] and book.count() == 2
    open(os.path.join(scratch, "empty.csv"), "w").close()
    for name, error in [("notes.json", files.UnsupportedFormat), ("absent.csv", FileNotFoundError), ("empty.csv", files.EmptyFile)]:
        try:
            files.load_table(spark, os.path.join(scratch, name))
            raise AssertionError(f"{name} should fail")
        except error:
            pass
