"""Re-runnable ingest jobs: the request log and the uploaded CSV files.

Both write into a store folder and can be run again at any time: a
second run adds only what is new, and a run stopped part way leaves
nothing half-visible. By default the store is a fresh folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.sources.schemas import REQUEST_SCHEMA
from tablelens.sources.tables import read_table, table_path
from tablelens.sources.uploads import LINE_SCHEMA
from tablelens.streaming.ingest import ingest_requests, ingest_upload_files, question_problem
from tablelens.workspace import fresh_folder


def ingest_request_log(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Valid, distinct requests loaded into a table keyed by request_id; invalid ones set aside."""
    target = store or fresh_folder(spark, "request-store")
    table = ingest_requests(spark, table_path(folder, "request_log"), target)
    return table.select(*[f.split(" ")[0] for f in REQUEST_SCHEMA.split(", ")])


INGEST_REQUEST_LOG_SQL = """
SELECT DISTINCT * FROM request_log
WHERE length(regexp_replace(question, '^\\s+|\\s+$', '', 'g')) BETWEEN 1 AND 1000
"""


def incremental_file_ingest(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Every uploaded CSV file loaded once into the records table, safe to re-run."""
    target = store or fresh_folder(spark, "upload-store")
    lines = read_table(spark, folder, "upload_lines", LINE_SCHEMA)
    listing = read_table(spark, folder, "data_files")
    return ingest_upload_files(spark, lines, listing, target)


def rejected_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct requests whose question is empty or too long, with the reason."""
    raw = spark.read.schema(REQUEST_SCHEMA).parquet(table_path(folder, "request_log")).dropDuplicates(["request_id"])
    checked = raw.withColumn("reason", question_problem(F.col("question")))
    return checked.where(F.col("reason").isNotNull()).select("request_id", "session_id", "received_at", "question", "reason")


REJECTED_REQUESTS_SQL = """
SELECT DISTINCT request_id, session_id, received_at, question,
       CASE WHEN length(regexp_replace(question, '^\\s+|\\s+$', '', 'g')) = 0 THEN 'empty' ELSE 'too long' END AS reason
FROM request_log
WHERE length(regexp_replace(question, '^\\s+|\\s+$', '', 'g')) NOT BETWEEN 1 AND 1000
"""
