"""Structured Streaming jobs over arriving files.

Each job reads new Parquet files from a landing folder, keeps its
progress and state in a checkpoint folder, and writes a result table.
Run with `trigger(availableNow=True)` (the default here) a job processes
everything that has arrived and stops; run again later it continues
from its checkpoint, so a stop never loses or repeats input.

Aggregating jobs emit only the keys a batch changed (update mode). The
sink appends each batch into its own folder, so the result table is a
changelog; `latest_by_key` reads its current state. A batch retried after
a failure appends identical rows, which the read collapses, and nothing
is ever deleted. Late rows are never dropped: the jobs set no
watermark, and their state holds one row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.dates import trim_all
from tablelens.operators.aggregate import wide_to_long
from tablelens.operators.joins import attach_constants
from tablelens.sources.schemas import LISTING_SCHEMA, LOG_SCHEMA, PURCHASE_SCHEMA, REQUEST_SCHEMA


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job reads, keeps its progress and writes."""

    landing: str
    checkpoint: str
    table: str


def arrivals(spark: SparkSession, landing: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in `landing` (a folder or glob), oldest first.

    `files_per_batch` caps a micro-batch; by default a batch takes every file
    that has arrived.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(writer, once: bool) -> None:
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise error


def _changelog_writer(table: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch. A retried batch appends the same rows again,
        # which `latest_by_key` reads as one row per key.
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(f"{table}/batch={batch_id:012d}")

    return write


def _read_or_none(reader) -> DataFrame | None:
    try:
        return reader()
    except AnalysisException:
        return None


def _changes(spark: SparkSession, table: str) -> DataFrame | None:
    """Rows of the newest snapshot (if any) and of every batch written after it."""
    log = _read_or_none(lambda: spark.read.option("basePath", table).parquet(f"{table}/batch=*"))
    snaps = _read_or_none(lambda: spark.read.option("basePath", table).parquet(f"{table}/snapshot=*"))
    if snaps is None:
        return None if log is None else log.drop("batch")
    upto = snaps.agg(F.max("snapshot")).first()[0]
    base = snaps.where(F.col("snapshot") == upto).drop("snapshot")
    if log is None:
        return base
    return base.unionByName(log.where(F.col("batch") > upto).drop("batch"))


def latest_by_key(spark: SparkSession, table: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Current state of a changelog table: the last written row of every key."""
    log = _changes(spark, table)
    if log is None:
        return spark.createDataFrame([], schema)
    values = [c for c in log.columns if c not in (*keys, "_batch")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_row"))
    return latest.select(*keys, "_row.*")


def compact_changelog(spark: SparkSession, table: str, keys: Sequence[str]) -> None:
    """Write the current state as a snapshot so later reads skip the batches before it.

    The snapshot goes into a new folder next to the batches; nothing is
    deleted, and a running stream keeps appending batches after it.
    """
    log = _changes(spark, table)
    if log is None:
        return
    upto = log.agg(F.max("_batch")).first()[0]
    values = [c for c in log.columns if c not in (*keys, "_batch")]
    current = log.groupBy(*keys).agg(F.max_by(F.struct(*values, "_batch"), F.col("_batch")).alias("_row"))
    target = f"{table}/snapshot={upto:012d}"
    if _read_or_none(lambda: spark.read.parquet(target)) is None:
        current.select(*keys, "_row.*").write.parquet(target)


def _aggregate_job(stream: DataFrame, folders: StreamFolders, once: bool) -> None:
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", folders.checkpoint)
        .foreachBatch(_changelog_writer(folders.table))
    )
    _run(writer, once)


def once_per_id(stream: DataFrame, key: str, arrival: str, redelivery_window: str | None) -> DataFrame:
    """Keep the first delivery of every id.

    Without a window the state holds every id ever seen, so a copy is dropped
    however late it comes. With a window such as "2 days" the state only
    covers ids delivered within that much arrival time, which bounds it;
    copies arriving later than the window would then pass again.
    """
    if redelivery_window is None:
        return stream.dropDuplicates([key])
    # Watermarks need a TIMESTAMP column; arrival times are stored without a zone.
    marked = stream.withColumn("_arrival", F.col(arrival).cast("timestamp")).withWatermark("_arrival", redelivery_window)
    return marked.dropDuplicatesWithinWatermark([key]).drop("_arrival")


def ingest_logs(spark: SparkSession, folders: StreamFolders, once: bool = True, redelivery_window: str | None = None) -> DataFrame:
    """Append every log record once to the log table, however often it is delivered.

    Deduplication state holds one entry per log_id seen (see `once_per_id`);
    the file sink and the checkpoint make the appends exactly-once across
    restarts.
    """
    stream = once_per_id(arrivals(spark, folders.landing, LOG_SCHEMA), "log_id", "arrived_at", redelivery_window)
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", folders.checkpoint).option("path", folders.table)
    _run(writer, once)
    return spark.read.schema(LOG_SCHEMA).parquet(folders.table)


def log_counts_per_minute(spark: SparkSession, folders: StreamFolders, once: bool = True, redelivery_window: str | None = None) -> DataFrame:
    """Log records per minute of event time and level, late records included."""
    logs = once_per_id(arrivals(spark, folders.landing, LOG_SCHEMA), "log_id", "arrived_at", redelivery_window)
    counts = logs.groupBy(F.date_trunc("minute", "ts").cast("timestamp_ntz").alias("minute"), F.upper(trim_all(F.col("level"))).alias("level")).agg(
        F.count("*").alias("records")
    )
    _aggregate_job(counts, folders, once)
    return latest_by_key(spark, folders.table, ["minute", "level"], "minute timestamp_ntz, level string, records bigint")


def request_metrics(spark: SparkSession, folders: StreamFolders, once: bool = True, redelivery_window: str | None = None) -> DataFrame:
    """Hourly requests, failures and mean processing time, each request counted once."""
    reqs = once_per_id(arrivals(spark, folders.landing, REQUEST_SCHEMA), "request_id", "logged_at", redelivery_window)
    failed = (F.col("status_code") == 500) | (F.col("success") == F.lit(False))
    hourly = reqs.groupBy(F.date_trunc("hour", "received_at").cast("timestamp_ntz").alias("hour")).agg(
        F.count("*").alias("requests"),
        F.count_if(failed).alias("failures"),
        F.avg("processing_time").alias("mean_time"),
    )
    _aggregate_job(hourly, folders, once)
    return latest_by_key(spark, folders.table, ["hour"], "hour timestamp_ntz, requests bigint, failures bigint, mean_time double")


def region_totals(spark: SparkSession, folders: StreamFolders, once: bool = True) -> DataFrame:
    """Running sum of present purchase amounts per region, then each region's share."""
    sales = arrivals(spark, folders.landing, PURCHASE_SCHEMA).where(F.col("region").isNotNull())
    amount = F.nanvl(F.col("amount"), F.lit(None).cast("double"))
    totals = sales.groupBy("region").agg(F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_amount"))
    _aggregate_job(totals, folders, once)
    current = latest_by_key(spark, folders.table, ["region"], "region string, total_amount double")
    overall = current.agg(F.sum("total_amount").alias("_all"))
    checked = current.withColumn(
        "total_amount",
        F.when(F.col("total_amount") < 0, F.raise_error(F.concat(F.lit("negative pie slice for category "), F.col("region")))).otherwise(
            F.col("total_amount")
        ),
    )
    return attach_constants(checked, overall).select(
        "region", "total_amount", F.try_divide(F.lit(100.0) * F.col("total_amount"), F.col("_all")).alias("share_pct")
    )


def missing_values(spark: SparkSession, folders: StreamFolders, schema: str = PURCHASE_SCHEMA, once: bool = True) -> DataFrame:
    """Per-column missing counts (NULL, or NaN in float columns) kept current as rows arrive."""
    rows = arrivals(spark, folders.landing, schema)
    names = rows.columns
    float_cols = {f.name for f in rows.schema.fields if f.dataType.typeName() in ("double", "float")}
    exprs = [F.count("*").alias("rows")]
    for i, name in enumerate(names):
        c = F.col(f"`{name}`")
        missing = c.isNull() | F.isnan(c) if name in float_cols else c.isNull()
        exprs.append(F.count_if(missing).alias(f"m{i}"))
    totals = rows.groupBy(F.lit(0).alias("_key")).agg(*exprs)
    _aggregate_job(totals, folders, once)
    fields = "_key int, rows bigint, " + ", ".join(f"m{i} bigint" for i in range(len(names)))
    current = latest_by_key(spark, folders.table, ["_key"], fields)
    long = wide_to_long(current, names, {"missing_count": ("m{i}", "bigint"), "rows": ("rows", "bigint")})
    return long.select("column_name", "missing_count", F.try_divide(F.col("missing_count") * 100.0, F.col("rows")).alias("missing_pct"))


def catalog_upsert(spark: SparkSession, folders: StreamFolders, once: bool = True) -> DataFrame:
    """A catalog with one row per path: its latest notice by modified_at, then file_id."""
    notices = arrivals(spark, folders.landing, LISTING_SCHEMA)
    latest = notices.groupBy("path").agg(
        F.max_by(
            F.struct("file_id", "file_name", "size_bytes", "modified_at", "uploaded_by"),
            F.struct("modified_at", "file_id"),
        ).alias("notice")
    )
    _aggregate_job(latest.select("path", "notice.*"), folders, once)
    return latest_by_key(
        spark,
        folders.table,
        ["path"],
        "path string, file_id bigint, file_name string, size_bytes bigint, modified_at timestamp_ntz, uploaded_by string",
    )
