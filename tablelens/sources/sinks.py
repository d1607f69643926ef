"""Writing results.

CSV output keeps text exactly: fields are quoted with doubled quotes
and leading or trailing spaces are kept (Spark trims them by default).
The caller names the target, and an existing target is an error. The
library never deletes a path it was given: `export_csv` replaces an export
by writing a new version beside the old one and then naming it the current
one, in a single small file. A stopped write leaves the old version current.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.names import quote
from tablelens.sources.uploads import missing_to_null

# Timestamp layout written and read back with full microsecond precision.
TIMESTAMP_LAYOUT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_LAYOUT,
    "timestampFormat": TIMESTAMP_LAYOUT,
    "nullValue": "",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as a folder of CSV parts with a header row; fail if `path` exists."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


# Marks a quoted empty field while reading, so it stays "" instead of becoming NULL.
EMPTY_MARK = "\u0000"


def read_csv_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by `write_csv` with the schema it was written from.

    An unquoted empty field is NULL and a quoted one ("") is the empty string.
    """
    raw = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").option("emptyValue", EMPTY_MARK).csv(path)
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = F.when(c == EMPTY_MARK, F.lit("")).otherwise(c)
        cols.append(c.alias(field.name))
    return raw.select(*cols)


class ExportExists(FileExistsError):
    pass


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def _current_version(spark: SparkSession, path: str) -> dict | None:
    """Number, folder and schema of the export that `path` holds now, if any."""
    if not _exists(spark, f"{path}/versions"):
        return None
    latest = spark.read.text(f"{path}/versions").select(F.max(F.struct(F.get_json_object("value", "$.number").cast("long"), "value"))["value"]).first()[0]
    return json.loads(latest) if latest else None


def export_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Save `df` at `path` as CSV parts with a header row.

    If there is anything at `path`, the call fails and leaves it unchanged,
    unless `replace` is set and it is an earlier export. That one stays
    current until the new one is complete; its files remain beside it.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    current = _current_version(spark, path)
    if _exists(spark, path) and not (replace and current):
        raise ExportExists(f"{path} exists" + ("" if current else " and is not an export"))
    folder = f"version-{uuid.uuid4().hex}"
    write_csv(df, f"{path}/{folder}")
    version = json.dumps({"number": current["number"] + 1 if current else 1, "folder": folder, "schema": df.schema.json()})
    spark.range(1).select(F.lit(version)).coalesce(1).write.mode("append").text(f"{path}/versions")


def load_export(spark: SparkSession, path: str, missing_tokens: bool = True) -> DataFrame:
    """The current export at `path`, with the types and exact values that it was saved with.

    As with any CSV file, text equal to a missing-value token is read as NULL, unless `missing_tokens` is off.
    """
    current = _current_version(spark, path.rstrip("/"))
    if current is None:
        raise FileNotFoundError(path)
    table = read_csv_back(spark, f"{path.rstrip('/')}/{current['folder']}", T.StructType.fromJson(json.loads(current["schema"])))
    if not missing_tokens:
        return table
    text = {field.name for field in table.schema.fields if isinstance(field.dataType, T.StringType)}
    return table.select(*[(missing_to_null(F.col(quote(c))) if c in text else F.col(quote(c))).alias(c) for c in table.columns])


def write_table(df: DataFrame, path: str) -> None:
    """Write `df` as a Parquet table; fail if `path` exists."""
    df.write.mode("errorifexists").parquet(path)
