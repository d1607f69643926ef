"""Stream jobs and re-runnable ingests: restarts neither lose nor repeat input."""

from __future__ import annotations

import datetime as dt
import os

from tablelens.sources.schemas import LISTING_SCHEMA, LOG_SCHEMA, PURCHASE_SCHEMA
from tablelens.streaming import jobs
from tablelens.streaming.ingest import committed_records, ingest_requests, ingest_upload_files

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def folders(root: str) -> jobs.StreamFolders:
    return jobs.StreamFolders(landing=f"{root}/landing/*", checkpoint=f"{root}/checkpoint", table=f"{root}/table")


def land(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/landing/{name}")


def log_row(log_id, minute, level="INFO", late_days=0):
    ts = T0 + dt.timedelta(minutes=minute)
    return (log_id, ts, ts + dt.timedelta(days=late_days, seconds=1), "api", level, "ok", None)


def test_log_ingest_and_minute_counts_survive_restart(spark, scratch):
    # Made-up log records: log 2 is delivered twice, in different batches; log 4 arrives two days late.
    land(spark, scratch, "a", [log_row(1, 0), log_row(2, 0, "info"), log_row(3, 1)], LOG_SCHEMA)
    first = jobs.log_counts_per_minute(spark, folders(scratch))
    assert {(r["level"], r["records"]) for r in first.collect()} == {("INFO", 2), ("INFO", 1)}
    land(spark, scratch, "b", [log_row(2, 0), log_row(4, 0, "ERROR", late_days=2), log_row(5, 1, " info ")], LOG_SCHEMA)
    counts = {(r["minute"], r["level"]): r["records"] for r in jobs.log_counts_per_minute(spark, folders(scratch)).collect()}
    assert counts == {(T0, "INFO"): 2, (T0, "ERROR"): 1, (T0 + dt.timedelta(minutes=1), "INFO"): 2}
    again = {(r["minute"], r["level"]): r["records"] for r in jobs.log_counts_per_minute(spark, folders(scratch)).collect()}
    assert again == counts


def test_log_table_keeps_each_record_once(spark, scratch):
    land(spark, scratch, "a", [log_row(1, 0), log_row(1, 0)], LOG_SCHEMA)
    jobs.ingest_logs(spark, folders(scratch))
    land(spark, scratch, "b", [log_row(1, 0), log_row(2, 3)], LOG_SCHEMA)
    table = jobs.ingest_logs(spark, folders(scratch))
    assert sorted(r["log_id"] for r in table.collect()) == [1, 2]


def sale(order_id, amount, region):
    return (order_id, "2024-01-01", "C1", "P1", amount, 1, region, T0)


def test_region_totals_and_missing_counts(spark, scratch):
    rows = [sale(1, 10.0, "West"), sale(2, float("nan"), "West"), sale(3, None, None), sale(4, 30.0, "East")]
    regions, missing_root = f"{scratch}/regions", f"{scratch}/missing"
    for root in (regions, missing_root):
        land(spark, root, "a", rows[:2], PURCHASE_SCHEMA)
    jobs.region_totals(spark, folders(regions))
    jobs.missing_values(spark, folders(missing_root))
    for root in (regions, missing_root):
        land(spark, root, "b", rows[2:], PURCHASE_SCHEMA)
    shares = {r["region"]: (r["total_amount"], r["share_pct"]) for r in jobs.region_totals(spark, folders(regions)).collect()}
    assert shares == {"West": (10.0, 25.0), "East": (30.0, 75.0)}
    missing = {r["column_name"]: r["missing_count"] for r in jobs.missing_values(spark, folders(missing_root)).collect()}
    assert missing["amount"] == 2 and missing["region"] == 1 and missing["order_id"] == 0


def test_catalog_keeps_latest_notice_per_path(spark, scratch):
    later = T0 + dt.timedelta(hours=1)
    land(spark, scratch, "a", [(1, "data/a.csv", "a.csv", 10, T0, None), (2, "data/b.csv", "b.csv", 5, T0, "s1")], LISTING_SCHEMA)
    jobs.catalog_upsert(spark, folders(scratch))
    land(spark, scratch, "b", [(3, "data/a.csv", "a.csv", 20, later, "s2"), (4, "data/b.csv", "b.csv", 7, T0, None)], LISTING_SCHEMA)
    catalog = {r["path"]: (r["file_id"], r["size_bytes"]) for r in jobs.catalog_upsert(spark, folders(scratch)).collect()}
    assert catalog == {"data/a.csv": (3, 20), "data/b.csv": (4, 7)}


def test_request_ingest_is_idempotent(spark, scratch):
    # Made-up requests: one repeated, one blank question, one far too long.
    schema = "request_id bigint, session_id string, received_at timestamp_ntz, logged_at timestamp_ntz, question string, file_name string, tool string, rounds int, success boolean, status_code int, processing_time double, error string"
    base = (None, T0, T0, "q", None, None, 1, True, 200, 1.0, None)
    rows = [(1, *base), (1, *base), (2, *base[:3], " \n ", *base[4:]), (3, *base[:3], "x" * 1001, *base[4:])]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/source")
    first = ingest_requests(spark, f"{scratch}/source", f"{scratch}/store")
    again = ingest_requests(spark, f"{scratch}/source", f"{scratch}/store")
    assert [r["request_id"] for r in first.collect()] == [1] and again.count() == 1
    reasons = {r["request_id"]: r["reason"] for r in spark.read.parquet(f"{scratch}/store/quarantine").collect()}
    assert reasons == {2: "empty", 3: "too long"}


def test_interrupted_upload_ingest_leaves_nothing_visible(spark, scratch):
    lines = spark.createDataFrame([(1, 1, "a,b"), (1, 2, "1,2"), (2, 1, "x"), (2, 2, "9")], "file_id bigint, line_no bigint, line string")
    listing = spark.createDataFrame([(1, "data/one.csv", "one.csv", 8, T0, None)], LISTING_SCHEMA)
    store = os.path.join(scratch, "store")
    interrupted = ingest_upload_files(spark, lines.where("file_id = 1"), listing, store, commit=False)
    assert interrupted.count() == 0
    full = ingest_upload_files(spark, lines, listing, store)
    assert sorted((r["file_id"], r["file_name"], r["value"]) for r in full.collect()) == [(1, "one.csv", "1"), (1, "one.csv", "2"), (2, None, "9")]
    assert committed_records(spark, store).count() == 3
    assert ingest_upload_files(spark, lines, listing, store).count() == 3


def test_bounded_dedup_window(spark, scratch):
    # Made-up logs: log 1 is delivered again within a day, so a two-day window still drops the copy.
    land(spark, scratch, "a", [log_row(1, 0), log_row(2, 1)], LOG_SCHEMA)
    jobs.ingest_logs(spark, folders(scratch), redelivery_window="2 days")
    again = log_row(1, 0)
    land(spark, scratch, "b", [(again[0], again[1], again[2] + dt.timedelta(hours=5), *again[3:]), log_row(3, 2)], LOG_SCHEMA)
    table = jobs.ingest_logs(spark, folders(scratch), redelivery_window="2 days")
    assert sorted(r["log_id"] for r in table.collect()) == [1, 2, 3]


def test_compacted_changelog_reads_the_same(spark, scratch):
    rows = [sale(1, 10.0, "West"), sale(2, 5.0, "East"), sale(3, 1.0, "West"), sale(4, 2.0, "North")]
    land(spark, scratch, "a", rows[:2], PURCHASE_SCHEMA)
    jobs.region_totals(spark, folders(scratch))
    jobs.compact_changelog(spark, f"{scratch}/table", ["region"])
    land(spark, scratch, "b", rows[2:], PURCHASE_SCHEMA)
    totals = {r["region"]: r["total_amount"] for r in jobs.region_totals(spark, folders(scratch)).collect()}
    assert totals == {"West": 11.0, "East": 5.0, "North": 2.0}
    jobs.compact_changelog(spark, f"{scratch}/table", ["region"])
    current = {r["region"]: r["total_amount"] for r in jobs.latest_by_key(spark, f"{scratch}/table", ["region"], "region string, total_amount double").collect()}
    assert current == totals
