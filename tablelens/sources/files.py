"""Loading a file by name into a typed DataFrame.

`load_table` picks the reader from the file's suffix: CSV, `.xlsx`
workbook (first sheet, first row as header) or Parquet. A missing path,
an unsupported suffix and an empty file are reported as distinct errors.

CSV files are read as text (Spark's reader with doubled-quote escaping
and spaces kept), the loader's missing-value tokens become NULL, and each
column's type is decided from all of its values in one aggregation: the
same rules as for uploaded lines, so "1d" and "$9.99" stay text.
"""

from __future__ import annotations

from collections import Counter

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.names import quote
from tablelens.functions.numeric import is_boolean_text, is_decimal_text, is_integer_text, text_to_boolean, text_to_double, text_to_long, text_to_whole_number
from tablelens.sources.uploads import missing_to_null
from tablelens.sources.workbooks import read_xlsx_cells, typed_cells


class UnsupportedFormat(ValueError):
    pass


class EmptyFile(ValueError):
    pass


READERS = {".csv": "csv", ".xlsx": "workbook", ".parquet": "parquet"}


def infer_and_cast(text: DataFrame) -> DataFrame:
    """Turn missing tokens into NULL and cast each text column to the type all its values share."""
    names = text.columns
    cleaned = text.select(*[missing_to_null(F.col(quote(n))).alias(n) for n in names])
    exprs = []
    for i, n in enumerate(names):
        c = F.col(quote(n))
        exprs += [
            F.count(c).alias(f"p{i}"),
            F.coalesce(F.bool_and(is_integer_text(c)), F.lit(True)).alias(f"i{i}"),
            F.count(text_to_long(c)).alias(f"l{i}"),
            F.count(text_to_whole_number(c)).alias(f"w{i}"),
            F.coalesce(F.bool_and(is_decimal_text(c)), F.lit(True)).alias(f"d{i}"),
            F.coalesce(F.bool_and(is_boolean_text(c)), F.lit(True)).alias(f"b{i}"),
        ]
    decision = cleaned.agg(*exprs).first()
    casts = []
    for i, n in enumerate(names):
        c = F.col(quote(n))
        if decision[f"p{i}"] == 0 or (decision[f"d{i}"] and not decision[f"i{i}"]):
            casts.append(text_to_double(c).alias(n))
        elif decision[f"i{i}"]:
            # Numbers too large for one type take the next that holds them all, text at last.
            held = {decision[f"w{i}"]: text_to_whole_number(c), decision[f"l{i}"]: text_to_long(c)}
            casts.append(held.get(decision[f"p{i}"], c).alias(n))
        elif decision[f"b{i}"]:
            casts.append(text_to_boolean(c).alias(n))
        else:
            casts.append(c.alias(n))
    return cleaned.select(*casts)


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """CSV with a header, every column as text; quoted fields may hold commas and line breaks.

    `multi_line` allows line breaks inside quotes at the cost of reading each
    file in one task; turn it off for large files known not to have them.
    """
    return (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", str(multi_line).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_workbook(spark: SparkSession, path: str) -> DataFrame:
    """The first sheet of one workbook as a table: header names as columns, one row per sheet row.

    Columns without a value are kept. Those without a name are called `_c0`,
    `_c1` and so on by their place, which also follows names that occur twice.
    """
    cells = read_xlsx_cells(spark, path).where("sheet_index = 0")
    typed = typed_cells(cells)
    counts = [F.count(value) for value in ("value_text", "value_number", "value_bool", "value_time")]
    kinds = {place: present for place, *present in typed.groupBy("col_index").agg(*counts).collect()}
    header = {row["col_index"]: row["value"] for row in cells.where("row_index = 0").select("col_index", "value").collect()}
    places = sorted(header.keys() | kinds.keys())
    written = Counter(name.lower() for name in header.values())
    names = {i: f"_c{i}" if not header.get(i) else f"{header[i]}{i}" if written[header[i].lower()] > 1 else header[i] for i in places}
    wide = typed.groupBy("row_index").pivot("col_index", places).agg(F.first(F.struct("value_text", "value_number", "value_bool", "value_time")))
    out = []
    for i in places:
        cell = F.col(str(i))
        values = [cell["value_text"], cell["value_number"], cell["value_bool"], cell["value_time"]]
        held = [value for value, count in zip(values, kinds.get(i, [0, 1, 0, 0])) if count]
        out.append((held[0] if len(held) == 1 else F.coalesce(*[value.cast("string") for value in values])).alias(names[i]))
    return wide.orderBy("row_index").select(*out)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Load one file by its suffix, with typed columns; raise a distinct error for each failure."""
    suffix = "." + path.rsplit(".", 1)[-1] if "." in path.rsplit("/", 1)[-1] else ""
    reader = READERS.get(suffix)
    if reader is None:
        raise UnsupportedFormat(f"{path}: unsupported file type {suffix or '(none)'}; supported: {', '.join(READERS)}")
    try:
        listing = spark.read.format("binaryFile").load(path).select("length")
    except AnalysisException as error:
        raise FileNotFoundError(path) from error
    if listing.isEmpty():
        raise EmptyFile(f"{path} is empty")
    if reader == "parquet":
        return spark.read.parquet(path)
    if reader == "workbook":
        return read_workbook(spark, path)
    return infer_and_cast(read_csv_text(spark, path))
