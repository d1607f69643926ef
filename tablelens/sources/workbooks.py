"""Workbooks: spreadsheet cells to typed values under their header names.

Workbook content arrives as cells (file_id, sheet_index, row_index,
col_index, cell_type, style, value), the form an xlsx sheet stores. Only
the first sheet is read and its first row is the header. A cell's type
decides its value column: text, number, boolean, or a date-styled number
counted in days from 1899-12-30.

`workbook_cells` produces those cells from the bytes of .xlsx files, which
executors decode in parallel with the Python standard library, and
`read_xlsx_cells` from a folder of such files.
"""

from __future__ import annotations

import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
from array import array
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.operators.joins import join_small

CELL_SCHEMA = "file_id bigint, sheet_index int, row_index int, col_index int, cell_type string, style string, value string"
# Day zero of spreadsheet date serials.
EPOCH = "1899-12-30 00:00:00"
MICROS_PER_DAY = 86_400_000_000


def typed_cells(cells: DataFrame) -> DataFrame:
    """First-sheet cells below the header, typed and named by their header cell."""
    sheet = cells.where(F.col("sheet_index") == 0)
    header = sheet.where(F.col("row_index") == 0).select("file_id", "col_index", F.col("value").alias("_header"))
    body = sheet.where(F.col("row_index") > 0)
    named = join_small(body, header, ["file_id", "col_index"], how="left")
    kind = F.col("cell_type")
    value = F.col("value")
    is_date = (kind == "n") & F.coalesce(F.col("style") == "date", F.lit(False))
    micros = F.round(value.cast("decimal(38,12)") * F.lit(MICROS_PER_DAY)).cast("bigint")
    return named.select(
        "file_id",
        F.col("row_index").cast("int").alias("row_index"),
        F.col("col_index").cast("int").alias("col_index"),
        F.coalesce(F.col("_header"), F.concat(F.lit("_c"), F.col("col_index").cast("string"))).alias("column_name"),
        F.when(kind.isin("s", "inlineStr", "str", "e"), value).alias("value_text"),
        F.when((kind == "n") & ~is_date, value.cast("double")).alias("value_number"),
        F.when(kind == "b", value == "1").alias("value_bool"),
        F.when(is_date, F.timestamp_add("MICROSECOND", micros, F.lit(EPOCH).cast("timestamp_ntz"))).when(kind == "d", value.try_cast("timestamp_ntz")).alias("value_time"),
    )


def workbook_rows(cells: DataFrame) -> DataFrame:
    """One row per workbook row with a map from header name to the cell's text.

    Useful for previewing a sheet; typed analysis should use `typed_cells`.
    """
    typed = typed_cells(cells)
    text = F.coalesce(
        F.col("value_text"), F.col("value_number").cast("string"), F.col("value_bool").cast("string"), F.col("value_time").cast("string")
    )
    return typed.groupBy("file_id", "row_index").agg(F.map_from_entries(F.collect_list(F.struct("column_name", text))).alias("cells"))


# Built-in number formats that display dates or times.
_DATE_FORMATS = {*range(14, 23), *range(45, 48)}
# Parts of a custom number format that are shown as they are, or set a colour, a locale or a condition.
_NOT_PLACES = re.compile(r'"[^"]*"|\\.|\[(?!(?:h+|m+|s+)\])[^\]]*\]', re.IGNORECASE)
_CELLS_AT_ONCE = 10_000
_DECODED = "sheet_index int, row_index int, col_index int, cell_type string, style string, value string"


def _name(element: ET.Element) -> str:
    return element.tag.rpartition("}")[2]


def _attribute(element: ET.Element, name: str) -> str | None:
    """An attribute by its name without a namespace."""
    return next((value for key, value in element.items() if key.rpartition("}")[2] == name), None)


def _elements(book: zipfile.ZipFile, path: str, name: str) -> Iterator[ET.Element]:
    """Whole elements called `name` of an XML file, read as a stream; each is forgotten after its turn."""
    with book.open(path) as source:
        open_elements: list[ET.Element] = []
        for event, element in ET.iterparse(source, ("start", "end")):
            if event == "start":
                open_elements.append(element)
                continue
            open_elements.pop()
            if _name(element) == name:
                yield element
            if open_elements and all(_name(outer) != name for outer in open_elements):
                open_elements[-1].remove(element)


def _plain_text(element: ET.Element) -> str:
    """Text of a string item: its own and that of its formatted runs, without reading aids."""
    runs = [run for child in element for run in ([child] if _name(child) == "t" else child if _name(child) == "r" else [])]
    return "".join(run.text or "" for run in runs if _name(run) == "t")


class SharedTexts:
    """The texts that cells refer to by number, end to end in one buffer."""

    def __init__(self, texts: Iterator[str]):
        self.data, self.ends = bytearray(), array("q", [0])
        for text in texts:
            self.data += text.encode("utf-8", "surrogatepass")
            self.ends.append(len(self.data))

    def __getitem__(self, number: int) -> str:
        if not 0 <= number < len(self.ends) - 1:
            raise ValueError(f"no shared text {number}")
        return self.data[self.ends[number] : self.ends[number + 1]].decode("utf-8", "surrogatepass")


def _targets(book: zipfile.ZipFile, path: str) -> dict[str | None, tuple[str, str]]:
    """Kind and path of the parts that the part at `path` refers to, by their id."""
    folder, file = posixpath.split(path)
    found = {}
    for link in _elements(book, posixpath.join(folder, "_rels", f"{file}.rels"), "Relationship"):
        target = posixpath.normpath(posixpath.join("/", folder, link.get("Target", ""))).lstrip("/")
        found[link.get("Id")] = (link.get("Type", "").rpartition("/")[2], target)
    return found


def shows_date(code: str) -> bool:
    """Whether a custom number format has a place for a year, month, day, hour, minute or second."""
    return re.search("[ymdhs]", _NOT_PLACES.sub("", code), re.IGNORECASE) is not None


def _date_styles(book: zipfile.ZipFile, path: str) -> set[str]:
    """Numbers of the cell styles that show numbers as dates."""
    formats = {f.get("numFmtId"): shows_date(f.get("formatCode", "")) for f in _elements(book, path, "numFmt")}
    styles = [xf.get("numFmtId", "0") for group in _elements(book, path, "cellXfs") for xf in group]
    return {str(i) for i, number in enumerate(styles) if int(number) in _DATE_FORMATS or formats.get(number)}


def _place(reference: str) -> tuple[int, int]:
    """Row and column, from 0, of a reference like B7."""
    letters = reference.rstrip("0123456789")
    column = 0
    for letter in letters.upper():
        column = column * 26 + ord(letter) - 64
    return int(reference[len(letters) :]) - 1, column - 1


def decode_xlsx(content: bytes) -> Iterator[tuple[int, int, int, str, str | None, str]]:
    """(sheet, row, column, type, style, value) of every cell with a value, sheet by sheet.

    The sheets are read as streams, so memory holds one row at a time and the
    shared texts. A row or cell without a reference follows the one before.
    Raises an error where the file is damaged, which can be after some cells.
    """
    book = zipfile.ZipFile(io.BytesIO(content))
    main = "xl/workbook.xml"
    if "_rels/.rels" in book.namelist():
        main = next((path for kind, path in _targets(book, "").values() if kind == "officeDocument"), main)
    parts = _targets(book, main)
    # Some writers leave out the links to these two and rely on their usual names.
    usual = {kind: f"xl/{kind}.xml" for kind in ("sharedStrings", "styles") if f"xl/{kind}.xml" in book.namelist()}
    of_kind = usual | {kind: path for kind, path in parts.values()}
    shared = SharedTexts(map(_plain_text, _elements(book, of_kind["sharedStrings"], "si")) if "sharedStrings" in of_kind else iter(()))
    dates = _date_styles(book, of_kind["styles"]) if "styles" in of_kind else set()
    sheets = [parts[_attribute(sheet, "id")][1] for sheet in _elements(book, main, "sheet")]
    for sheet_index, path in enumerate(sheets):
        row_index = -1
        for row in _elements(book, path, "row"):
            row_index = int(row.get("r", row_index + 2)) - 1
            col_index = -1
            for cell in row:
                col_index = _place(cell.get("r"))[1] if cell.get("r") else col_index + 1
                cell_type = cell.get("t", "n")
                held = {_name(child): child for child in cell}
                if cell_type == "inlineStr":
                    value = _plain_text(held["is"]) if "is" in held else None
                else:
                    value = held["v"].text if "v" in held else None
                    if cell_type == "s" and value is not None:
                        value = shared[int(value)]
                    elif cell_type == "str" and "v" in held:
                        value = value or ""
                if value is not None:
                    yield sheet_index, row_index, col_index, cell_type, "date" if cell_type == "n" and cell.get("s", "0") in dates else None, value


def _decoded(files: DataFrame) -> DataFrame:
    """Rows of `files` (with `content`) repeated for each cell, or once with an `error` where the file cannot be read."""
    kept = [field for field in files.schema.fields if field.name != "content"]
    kind = T.StructType([*kept, *T._parse_datatype_string(_DECODED).fields, T.StructField("error", T.StringType())])
    place = files.columns.index("content")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                content, own = batch.column(place)[i].as_py(), [column for j, column in enumerate(batch.columns) if j != place]
                error = None
                try:
                    # Read through once first: a file damaged near its end must not leave half its cells.
                    for _ in decode_xlsx(content or b""):
                        pass
                    cells = decode_xlsx(content or b"")
                except Exception as problem:
                    error, cells = f"{type(problem).__name__}: {problem}", iter([(None,) * 6])
                while held := list(islice(cells, _CELLS_AT_ONCE)):
                    repeated = [column.take(pa.array([i] * len(held))) for column in own]
                    columns = [pa.array(column, field) for column, field in zip(zip(*held), [pa.int32()] * 3 + [pa.string()] * 3)]
                    yield pa.RecordBatch.from_arrays([*repeated, *columns, pa.array([error] * len(held), pa.string())], kind.names)

    return files.mapInArrow(decode, kind)


def workbook_cells(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells of raw workbooks, and the workbooks that cannot be read.

    `files` has the .xlsx files as `content` and any other columns, which both
    results keep. Cells have `sheet_index` in workbook order, `row_index` and
    `col_index` from 0 at A1, the stored `cell_type`, `style` (date or null) and
    `value`; hidden sheets count, cells without a value do not. Unreadable
    files, null and empty content among them, have no cells but an `error`.

    Executors decode the files in parallel and pass cells on a few thousand at
    a time, so one huge sheet needs no more memory than a small one.
    """
    decoded = _decoded(files)
    return decoded.where("error IS NULL").drop("error"), decoded.where("error IS NOT NULL").select(*[c for c in files.columns if c != "content"], "error")


def read_xlsx_cells(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Cells of every .xlsx workbook in `folder`; a file that cannot be read fails the job by its path.

    Spark packs files into read tasks by size, so large workbooks get their
    own tasks and small ones share; no workbook passes through the driver.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "content")
    problem = F.concat("path", F.lit(" cannot be read: "), "error")
    readable = F.when(F.col("error").isNotNull(), F.raise_error(problem).cast("boolean")).otherwise(True)
    return _decoded(files).where(readable).select(F.xxhash64("path").alias("file_id"), *[field.name for field in T._parse_datatype_string(_DECODED)])
