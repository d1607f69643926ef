"""Write pages as WARC archives and read archives of any size in parallel.

An archive is cut at every occurrence of the version line that starts a
record, also where the line is part of a page. Each cut gives the offset
its record would end at. Where that is the next cut, the chain of records
simply goes on; the other cuts are breaks. Following the breaks from the
start of the file by pointer jumping tells true records from version lines
inside pages, which are then joined back together.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.workspace import cut_lineage, fresh_folder

VERSION_LINE = "WARC/1.1\r\n"
# What the version lines that the reader knows have in common.
_MARK = "WARC/1."
_END = "\r\n\r\n"
_DIGITS, _LETTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a string's UTF-8 bytes in base 32, upper case."""
    digest = F.sha1(payload.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), _DIGITS, _LETTERS)


def write_archives(pages: DataFrame, path: str, revisit_from: int = 0, page_id: str = "page_id") -> None:
    """Write one record per row of `pages` (an id, `url`, `html`) to the new folder `path`.

    The payload is the page in UTF-8, empty for null. Of pages with equal
    payloads of at least `revisit_from` bytes, the one with the smallest id
    is stored whole, as a response; the others become revisit records that
    refer to it. Rows that repeat the smallest id are responses too. A null
    url gives a record without a target; line breaks in one are encoded.
    """
    page = pages.select(F.col(page_id).alias("id"), "url", F.coalesce("html", F.lit("")).alias("payload"))
    page = page.withColumn("bytes", F.octet_length("payload")).withColumn("digest", base32_sha1(F.col("payload")))
    first = page.where(F.col("bytes") >= revisit_from).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    # Stored first, so that Spark knows its size and moves the pages only if it is large.
    page = page.join(cut_lineage(first.select("digest", "first"), "repeated-pages"), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(_END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    lines = [
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        F.date_format(F.convert_timezone(None, F.lit("UTC"), F.current_timestamp().cast("timestamp_ntz")), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first"), F.lit(">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    record = F.concat(F.lit(VERSION_LINE), F.concat_ws("\r\n", *lines), F.lit(_END), block)
    page.select(record.alias("record")).write.option("lineSep", _END).text(path)


def _header(name: str) -> Column:
    value = F.regexp_extract("header", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the uncompressed archives of version 1.0 or 1.1 under `path`, whole and in no order.

    Returns `file`, `offset`, `header` (the lines after the version line) and
    `block` (the record's content). A record that states no length, or one
    that runs past the end of the file, takes what follows up to the end it
    states; reading goes on with the first version line after that. An empty
    folder gives no records.
    """
    header = F.substring_index("value", _END, 1)
    length = F.coalesce(F.regexp_extract(header, r"(?im)^Content-Length:[ \t]*(\d{1,18})", 1).try_cast("long"), F.lit(0))
    end = F.octet_length(header) + len(_END) + length + len(_END)
    size = F.octet_length("value").cast("long") + len(_MARK)

    lines = spark.read.option("lineSep", _MARK).text(path)
    cut = lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block_start"), size.alias("size"), (end + len(_MARK)).alias("step"))
    # Stored once: where Spark splits a file can differ between two scans of it.
    stored = fresh_folder(spark, "archive-cuts")
    cut.mapInArrow(_with_bytes_before, "value string, file string, block_start long, size long, step long, before long").write.option("compression", "zstd").parquet(stored)
    cut = spark.read.parquet(stored)

    by_file = Window.partitionBy("file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = cut.groupBy("file", "block_start").agg(F.sum("size").alias("bytes"))
    blocks = cut_lineage(blocks.select("file", "block_start", F.coalesce(F.sum("bytes").over(by_file), F.lit(0)).alias("base")), "archive-blocks")
    cut = cut.join(blocks, ["file", "block_start"]).withColumn("offset", F.col("base") + F.col("before") - len(_MARK)).where("offset >= 0")
    inner = cut_lineage(_inside_records(cut.select("file", "offset", "size", "step")), "archive-breaks")
    whole = cut.join(inner, ["file", "offset"], "left").select("file", "offset", "value", "owner")
    parts = F.array_sort(F.collect_list(F.struct("offset", "value")))
    joined = whole.where("owner IS NOT NULL").groupBy("file", F.col("owner").alias("offset")).agg(F.array_join(F.transform(parts, lambda p: p["value"]), _MARK).alias("value"))
    records = whole.where("owner IS NULL").select("file", "offset", "value").unionByName(joined)
    content = F.expr("substring(value, length(header) + 5, length(value) - length(header) - 8)")
    lines = F.regexp_replace("header", r"^[^\r\n]*\r\n", "").alias("header")
    return records.withColumn("header", header).select("file", "offset", lines, content.alias("block"))


def _with_bytes_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each cut the bytes before it in its split; a task reads its splits one by one, each from start to end."""
    split, before = None, 0
    for batch in batches:
        places = []
        for *own, size in zip(*(batch.column(name).to_pylist() for name in ("file", "block_start", "size"))):
            if own != split:
                split, before = own, 0
            places.append(before)
            before += size
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())], [*batch.schema.names, "before"])


def _inside_records(places: DataFrame) -> DataFrame:
    """Cuts that belong to records with version lines inside: `file`, `offset` and the `owner` record's offset."""
    breaks = cut_lineage(places.where("step <> size").select("file", "offset", (F.col("offset") + F.col("step")).alias("end")), "archive-breaks")
    reached = _reached(breaks)
    marked = places.select("file", "offset").join(reached.select("file", "offset", F.col("offset").alias("owner"), "end"), ["file", "offset"], "left")
    if reached.isEmpty():
        return marked.select("file", "offset", "owner").limit(0)
    before = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    owner = F.last(F.when(F.col("owner").isNotNull(), F.struct("owner", "end")), ignorenulls=True).over(before)
    owned = marked.join(reached.select("file").distinct(), "file", "left_semi").select("file", "offset", owner.alias("last"))
    return owned.where("offset < last.end").select("file", "offset", "last.owner")


def _reached(breaks: DataFrame) -> DataFrame:
    """The breaks met when records are followed from the start of each file.

    Every break points at the first one at or after the end it states. Each
    pass adds what the known breaks point at and doubles the reach of the
    pointers, so passes grow with the logarithm of the number of breaks.
    """
    if breaks.isEmpty():
        return breaks
    stops = breaks.select("file", F.col("offset").alias("at"), F.col("offset").alias("stop"), F.lit(None).cast("long").alias("start"))
    jumps = breaks.select("file", F.col("end").alias("at"), F.lit(None).cast("long").alias("stop"), F.col("offset").alias("start"))
    ahead = Window.partitionBy("file").orderBy("at").rangeBetween(0, Window.unboundedFollowing)
    links = stops.unionByName(jumps).withColumn("next", F.min("stop").over(ahead)).where("start IS NOT NULL").select("file", F.col("start").alias("offset"), "next")
    known = breaks.groupBy("file").agg(F.min("offset").alias("offset"))
    count = known.count()
    while True:
        links = cut_lineage(links.where("next IS NOT NULL"), "archive-links")
        known = cut_lineage(known.unionByName(known.join(links, ["file", "offset"]).select("file", F.col("next").alias("offset"))).distinct(), "archive-known")
        before, count = count, known.count()
        if count == before:
            return breaks.join(known, ["file", "offset"], "left_semi")
        onward = links.select("file", F.col("offset").alias("next"), F.col("next").alias("after"))
        links = links.join(onward, ["file", "next"]).select("file", "offset", F.col("after").alias("next"))


def stored_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages read back from archives that `write_archives` made.

    Returns `page_id`, `url`, `payload_bytes`, `payload_digest`,
    `record_type`, `refers_to` and `html`. Size and digest are those of the
    whole payload, computed for responses and taken from the record for
    revisits, whose `html` is null.
    """
    records = read_archives(spark, path)
    page = r"<urn:page:(-?\d+)>"
    revisit = _header("WARC-Type") == "revisit"
    html = F.when(~revisit, F.expr("substring(block, locate('\\r\\n\\r\\n', block) + 4)"))
    stated = F.regexp_extract("block", r"(?i)\r\nContent-Length:[ \t]*(\d+)", 1).try_cast("long")
    return records.select(
        F.regexp_extract(_header("WARC-Record-ID"), page, 1).try_cast("long").alias("page_id"),
        _header("WARC-Target-URI").alias("url"),
        F.when(revisit, stated).otherwise(F.octet_length(html)).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index(_header("WARC-Payload-Digest"), ":", -1)).otherwise(base32_sha1(html)).alias("payload_digest"),
        _header("WARC-Type").alias("record_type"),
        F.regexp_extract(_header("WARC-Refers-To"), page, 1).try_cast("long").alias("refers_to"),
        html.alias("html"),
    )
