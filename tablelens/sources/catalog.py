"""The upload folder: which files exist, which can be loaded, which a request names.

The folder listing is a table of (file_id, path, file_name, size_bytes,
modified_at, uploaded_by). Files are reachable by name only directly
inside the folder; a loader picks its reader from the case-sensitive
suffix. `list_folder` builds the same listing from a real directory.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.dates import trim_all
from tablelens.operators.joins import join_small

FOLDER = "data/"
# Suffixes (case-sensitive) each reader accepts.
CSV_SUFFIXES = (".csv",)
WORKBOOK_SUFFIXES = (".xlsx", ".xls")


def _ends_with_any(c: Column, suffixes: tuple[str, ...]) -> Column:
    test = F.lit(False)
    for s in suffixes:
        test = test | c.endswith(s)
    return test


def in_folder(listing: DataFrame, folder: str = FOLDER) -> Column:
    """True for files directly inside the folder (not in a sub-folder)."""
    return F.col("path") == F.concat(F.lit(folder), F.col("file_name"))


def reader_for(name: Column) -> Column:
    return F.when(_ends_with_any(name, CSV_SUFFIXES), "csv").when(_ends_with_any(name, WORKBOOK_SUFFIXES), "workbook")


def list_data_files(listing: DataFrame, folder: str = FOLDER) -> DataFrame:
    """CSV and workbook files directly inside the folder, empty ones included."""
    name = F.col("file_name")
    listed = listing.where(in_folder(listing, folder) & _ends_with_any(name, CSV_SUFFIXES + WORKBOOK_SUFFIXES))
    return listed.select("file_name", "size_bytes", "modified_at")


def classify_files(listing: DataFrame, folder: str = FOLDER) -> DataFrame:
    """Per file: the reader that loads it and a status (not_found, unsupported, empty, ok)."""
    reader = reader_for(F.col("file_name"))
    status = (
        F.when(~in_folder(listing, folder), "not_found")
        .when(reader.isNull(), "unsupported")
        .when(F.col("size_bytes") == 0, "empty")
        .otherwise("ok")
    )
    return listing.select(
        "file_id",
        "file_name",
        F.when(status.isin("empty", "ok"), reader).alias("reader"),
        status.alias("status"),
    )


def resolve_requested_name(file_name: Column) -> Column:
    """The name a request points at: trimmed, then only the part after the last '/'."""
    return F.regexp_extract(trim_all(file_name), r"([^/]*)$", 1)


def validate_requests(requests: DataFrame, listing: DataFrame, folder: str = FOLDER) -> DataFrame:
    """Per distinct request naming a file: the resolved name and whether the folder holds it."""
    asked = requests.where(F.col("file_name").isNotNull()).dropDuplicates(["request_id"])
    asked = asked.select("request_id", "file_name", resolve_requested_name(F.col("file_name")).alias("resolved_name"))
    paths = listing.select(F.col("path").alias("_path")).distinct()
    found = join_small(asked, paths, F.concat(F.lit(folder), F.col("resolved_name")) == F.col("_path"), how="left")
    return found.select("request_id", "file_name", "resolved_name", F.col("_path").isNotNull().alias("found"))


def request_counts_by_file(requests: DataFrame, listing: DataFrame, folder: str = FOLDER) -> DataFrame:
    """Requests per resolved file name and whether the folder holds that file."""
    validated = validate_requests(requests, listing, folder)
    return validated.groupBy("resolved_name").agg(F.count("*").alias("requests"), F.max("found").alias("found"))


def list_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """A listing of a real directory with the listing table's columns.

    Uses the binaryFile source and reads only file metadata, never the
    content. That source skips zero-byte files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(folder)
    # Compare paths without their file-system scheme ("file:/x" and "file:///x" are one path).
    base = re.sub(r"^file:/*", "/", folder.rstrip("/")) + "/"
    path = F.regexp_replace(F.col("path"), r"^file:/*", "/")
    return files.select(
        F.xxhash64(F.col("path")).alias("file_id"),
        F.concat(F.lit(FOLDER), F.substring(path, len(base) + 1, 1_000_000)).alias("path"),
        F.regexp_extract(F.col("path"), r"([^/]*)$", 1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.lit(None).cast("string").alias("uploaded_by"),
    )
