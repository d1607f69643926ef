"""Re-runnable batch ingests into keyed tables.

Without a transactional table format, a re-runnable ingest needs a
commit point. Each run here writes its rows tagged with a run id, then
appends the ids it finished to a small manifest. Readers only see rows
whose (key, run id) is in the manifest, so a run stopped part way leaves
nothing visible, and running again redoes exactly the unfinished work.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.dates import trim_all
from tablelens.operators.joins import join_small
from tablelens.sources.schemas import REQUEST_SCHEMA
from tablelens.sources.uploads import parse_uploads

# Longest question the service accepts, in characters after trimming.
MAX_QUESTION_CHARS = 1000


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def question_problem(question) -> F.Column:
    """Why a question is invalid ("empty" or "too long"), or NULL when it is valid."""
    text = trim_all(question)
    return F.when(text == "", "empty").when(F.char_length(text) > MAX_QUESTION_CHARS, "too long")


def ingest_requests(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Load request records into a table keyed by request_id; invalid ones go to quarantine.

    `source` is a Parquet folder read with the fixed request schema.
    `store` holds `requests` (valid, one row per request_id) and
    `quarantine` (invalid, with the reason). Re-running adds nothing twice.
    """
    raw = spark.read.schema(REQUEST_SCHEMA).parquet(source)
    distinct = raw.dropDuplicates(["request_id"])
    checked = distinct.withColumn("_problem", question_problem(F.col("question")))
    valid = checked.where(F.col("_problem").isNull()).drop("_problem")
    invalid = checked.where(F.col("_problem").isNotNull()).withColumnRenamed("_problem", "reason")

    table, quarantine = f"{store}/requests", f"{store}/quarantine"
    existing = _read_or_none(spark, table)
    if existing is not None:
        valid = valid.join(existing.select("request_id"), "request_id", "left_anti")
    valid.write.mode("append").parquet(table)
    held = _read_or_none(spark, quarantine)
    if held is not None:
        invalid = invalid.join(held.select("request_id"), "request_id", "left_anti")
    invalid.write.mode("append").parquet(quarantine)
    return spark.read.parquet(table)


RECORD_COLUMNS = ["file_id", "file_name", "line_no", "position", "column_name", "value"]


def ingest_upload_files(spark: SparkSession, lines: DataFrame, listing: DataFrame, store: str, commit: bool = True) -> DataFrame:
    """Parse and add the uploaded CSV files not loaded before; return the records table.

    `lines` are raw upload lines, `listing` the folder listing (for file
    names). `store` holds `records` (keyed by file_id, line_no, position),
    `quarantine` and the `loaded` manifest. `commit=False` stops before the
    manifest is written, as an interrupted run would.
    """
    records_path, quarantine_path, loaded_path = f"{store}/records", f"{store}/quarantine", f"{store}/loaded"
    loaded = _read_or_none(spark, loaded_path)
    files = lines.select("file_id").distinct()
    pending = files if loaded is None else files.join(loaded.select("file_id"), "file_id", "left_anti")
    run_id = uuid.uuid4().hex
    if not pending.isEmpty():
        batch = join_small(lines, pending, "file_id", how="left_semi")
        parsed = parse_uploads(batch)
        names = listing.select("file_id", "file_name")
        records = join_small(parsed.records(), names, "file_id", how="left")
        records.select(*RECORD_COLUMNS, F.lit(run_id).alias("run_id")).write.mode("append").parquet(records_path)
        parsed.quarantine().withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(quarantine_path)
        if commit:
            pending.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(loaded_path)
    return committed_records(spark, store)


def committed_records(spark: SparkSession, store: str) -> DataFrame:
    """Records of committed runs only (rows of interrupted runs stay invisible)."""
    loaded = _read_or_none(spark, f"{store}/loaded")
    records = _read_or_none(spark, f"{store}/records")
    if loaded is None or records is None:
        return spark.createDataFrame([], "file_id bigint, file_name string, line_no bigint, position int, column_name string, value string")
    visible = join_small(records, loaded.select("file_id", "run_id"), ["file_id", "run_id"], how="left_semi")
    return visible.select(*RECORD_COLUMNS)
