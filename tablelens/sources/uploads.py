"""Uploaded CSV files held as raw lines.

The upload store keeps every CSV file as rows of (file_id, line_no, line),
line 1 being the header. This module turns those lines into records the
way a CSV loader without options would: comma-separated fields, double
quotes around fields that hold commas or line breaks, `""` for a quote
inside them, missing-value tokens read as NULL, short records padded and
over-long records set aside.

Splitting is a JVM regular expression (`regexp_extract_all`), so parsing
runs inside whole-stage code generation with no Python workers. Headers
are one small row per file, joined to the data lines by broadcast when
their count allows it; a file holding a third of all lines then costs no
shuffle at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.dates import trim_all
from tablelens.functions.numeric import is_boolean_text, is_decimal_text, is_integer_text, text_to_double, text_to_whole_number
from tablelens.operators.joins import BROADCAST_ROWS, join_small

# The text values a CSV loader without options reads as missing.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# One CSV field, starting at the line start or right after a comma. Quotes
# enclose a field only at its start; elsewhere, or never closed, they are text.
FIELD_PATTERN = r'(?<=^|,)("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
QUOTED_FIELD = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'

LINE_SCHEMA = "file_id bigint, line_no bigint, line string"


def split_fields(line: Column) -> Column:
    """The fields of one CSV line, enclosing quotes removed and `""` read as `"`."""
    raw = F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)

    def unquoted(field: Column) -> Column:
        inner = F.replace(F.regexp_extract(field, QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
        return F.when(field.rlike(QUOTED_FIELD), F.concat(inner, F.regexp_extract(field, QUOTED_FIELD, 2))).otherwise(field)

    return F.transform(raw, unquoted)


def missing_to_null(value: Column) -> Column:
    return F.when(~value.isin(MISSING_TOKENS), value)


@dataclass(frozen=True)
class ParsedUploads:
    """Uploaded lines parsed once and shared by every job that reads them.

    headers: file_id, header (field names as written), names (empty names
             replaced by `_c<index>`), width.
    lines:   file_id, line_no, kind ("record", "blank" or "quarantined"),
             values (padded, missing tokens as NULL; NULL unless a record),
             fields (raw field count), line.
    """

    headers: DataFrame
    lines: DataFrame
    broadcast_headers: bool = True

    def header_side(self, *columns: str) -> DataFrame:
        side = self.headers.select("file_id", *columns)
        return F.broadcast(side) if self.broadcast_headers else side

    def records(self) -> DataFrame:
        """One row per kept record and header position."""
        kept = self.lines.where(F.col("kind") == "record")
        with_names = kept.join(self.header_side("names"), "file_id")
        return with_names.select(
            "file_id",
            "line_no",
            F.posexplode(F.arrays_zip(F.col("names").alias("column_name"), F.col("values").alias("value"))).alias("pos", "cell"),
        ).select(
            "file_id",
            "line_no",
            (F.col("pos") + 1).cast("int").alias("position"),
            F.col("cell.column_name").alias("column_name"),
            F.col("cell.value").alias("value"),
        )

    def quarantine(self) -> DataFrame:
        """Records with more fields than their header, with the reason."""
        bad = self.lines.where(F.col("kind") == "quarantined")
        return bad.select("file_id", "line_no", "line", F.lit("more fields than the header").alias("reason"))


def parse_uploads(lines: DataFrame) -> ParsedUploads:
    """Parse raw upload lines (file_id, line_no, line) into headers and records."""
    header_lines = lines.where(F.col("line_no") == 1)
    headers = header_lines.select(
        "file_id",
        split_fields(F.col("line")).alias("header"),
    ).select(
        "file_id",
        "header",
        F.transform("header", lambda name, i: F.when(name == "", F.concat(F.lit("_c"), i.cast("string"))).otherwise(name)).alias("names"),
        F.size("header").alias("width"),
    )
    data = lines.where(F.col("line_no") > 1)
    # One small row per file; counted once, broadcast to the lines when it fits.
    small = headers.count() <= BROADCAST_ROWS
    side = headers.select("file_id", "width")
    joined = data.join(F.broadcast(side) if small else side, "file_id", "left")
    # Split once into its own column; the expressions below only read it.
    joined = joined.withColumn("_fields", split_fields(F.col("line")))
    fields = F.col("_fields")
    count = F.size(fields)
    kind = F.when(F.col("line") == "", "blank").when(count > F.col("width"), "quarantined").otherwise("record")
    padded = F.transform(
        F.sequence(F.lit(1), F.col("width")),
        lambda p: F.when(p <= count, missing_to_null(F.element_at(fields, p))),
    )
    parsed = joined.select(
        "file_id",
        "line_no",
        kind.alias("kind"),
        F.when(kind == "record", padded).alias("values"),
        F.when(F.col("line") == "", 0).otherwise(count).alias("fields"),
        "line",
    )
    return ParsedUploads(headers=headers, lines=parsed, broadcast_headers=small)


def infer_types(records: DataFrame) -> DataFrame:
    """Each column's type decided from all its values, as a loader without options would.

    BIGINT if every present value is an integer, else DOUBLE if every one is
    a decimal number (inf and nan included), else BOOLEAN if every one is a
    True/False spelling, else STRING. A column with no present value is
    DOUBLE. Also returns the missing count and the distinct numeric values.
    """
    v = F.col("value")
    stats = records.groupBy("file_id", "position", "column_name").agg(
        F.count(v).alias("present"),
        F.count_if(v.isNull()).alias("missing_count"),
        F.bool_and(is_integer_text(v)).alias("all_int"),
        F.bool_and(is_decimal_text(v)).alias("all_dec"),
        F.bool_and(is_boolean_text(v)).alias("all_bool"),
        F.count("*").alias("records"),
    )
    inferred = (
        F.when(F.col("present") == 0, "DOUBLE")
        .when(F.col("all_int"), "BIGINT")
        .when(F.col("all_dec"), "DOUBLE")
        .when(F.col("all_bool"), "BOOLEAN")
        .otherwise("STRING")
    )
    return stats.select(
        "file_id",
        F.col("position").cast("int").alias("position"),
        "column_name",
        inferred.alias("inferred_type"),
        F.col("missing_count").cast("bigint").alias("missing_count"),
        "records",
    )


def numeric_distinct(records: DataFrame) -> DataFrame:
    """Distinct present integer and decimal values of every column."""
    v = F.col("value")
    return records.groupBy("file_id", "position").agg(
        F.count_distinct(text_to_whole_number(v)).alias("distinct_long"),
        F.count_distinct(text_to_double(v)).alias("distinct_double"),
    )


def header_names(parsed: ParsedUploads) -> DataFrame:
    """Header fields per file and position with trimmed, lower-cased names and collisions."""
    exploded = parsed.headers.select("file_id", F.posexplode("header").alias("pos", "original_name"))
    named = exploded.select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "original_name",
        F.lower(trim_all(F.col("original_name"))).alias("normalised_name"),
    )
    clashes = named.groupBy("file_id", "normalised_name").agg(F.count("*").alias("_same"))
    return named.join(clashes, ["file_id", "normalised_name"]).select(
        "file_id", "position", "original_name", "normalised_name", (F.col("_same") > 1).alias("collides")
    )


def name_mapping(parsed: ParsedUploads) -> tuple[DataFrame, DataFrame]:
    """How to rename each file's columns to trimmed lower-case names: (mapping, files in which new names collide)."""
    renamed = parsed.headers.select("file_id", "names", F.transform("names", lambda n: F.lower(trim_all(n))).alias("targets"))
    distinct = F.size(F.array_distinct("targets")) == F.size("targets")
    pairs = F.posexplode(F.arrays_zip(F.col("names").alias("source_name"), F.col("targets").alias("target_name"))).alias("pos", "pair")
    mapping = renamed.where(distinct).select("file_id", pairs).select("file_id", (F.col("pos") + 1).cast("int").alias("position"), "pair.source_name", "pair.target_name")
    return mapping, renamed.where(~distinct).select("file_id", F.col("names").alias("source_names"))


def numeric_check(records: DataFrame, position: int) -> tuple[DataFrame, DataFrame]:
    """Strict conversion of one column: (converted rows of clean files, failing files).

    A file converts only if every present value of the column is numeric;
    otherwise it yields no rows and is reported with one offending value.
    """
    cells = records.where(F.col("position") == position)
    bad = ~is_decimal_text(F.col("value"))
    decision = cells.groupBy("file_id", "column_name").agg(
        F.count_if(F.col("value").isNotNull() & bad).alias("bad_values"),
        F.min(F.when(F.col("value").isNotNull() & bad, F.col("value"))).alias("example"),
    )
    failures = decision.where(F.col("bad_values") > 0).select(
        "file_id",
        "column_name",
        "bad_values",
        "example",
        F.concat(F.lit("column "), F.col("column_name"), F.lit(" of file "), F.col("file_id").cast("string"), F.lit(" holds non-numeric value "), F.col("example")).alias("error"),
    )
    clean = decision.where(F.col("bad_values") == 0).select("file_id")
    rows = join_small(cells, clean, "file_id", how="left_semi").select("file_id", "line_no", text_to_double(F.col("value")).alias("price"))
    return rows, failures


def lenient_numbers(records: DataFrame, position: int) -> DataFrame:
    """One column converted leniently: non-numeric text becomes NULL."""
    cells = records.where(F.col("position") == position)
    return cells.select("file_id", "line_no", F.col("value").alias("price_text"), text_to_double(F.col("value")).alias("price"))


def file_profile(parsed: ParsedUploads) -> DataFrame:
    """Per file: header width, kept / quarantined / blank lines, missing cells, repeated records."""
    lines = parsed.lines
    counts = lines.groupBy("file_id").agg(
        F.count_if(F.col("kind") == "record").alias("records"),
        F.count_if(F.col("kind") == "quarantined").alias("quarantined"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.coalesce(F.sum(F.size(F.filter("values", lambda x: x.isNull()))), F.lit(0)).alias("missing_cells"),
    )
    distinct = (
        lines.where(F.col("kind") == "record")
        .groupBy("file_id", "values")
        .agg(F.count("*").alias("_c"))
        .groupBy("file_id")
        .agg(F.count("*").alias("distinct_records"))
    )
    heads = parsed.headers.select("file_id", F.col("width").cast("int").alias("header_fields"))
    out = heads.join(counts, "file_id", "left").join(distinct, "file_id", "left")
    return out.select(
        "file_id",
        "header_fields",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
        F.coalesce("blank_lines", F.lit(0)).cast("bigint").alias("blank_lines"),
        F.coalesce("missing_cells", F.lit(0)).cast("bigint").alias("missing_cells"),
        (F.coalesce("records", F.lit(0)) - F.coalesce("distinct_records", F.lit(0))).cast("bigint").alias("duplicate_records"),
    )


def file_quality(parsed: ParsedUploads) -> DataFrame:
    """Per file: columns, columns with issues and the 50-100 quality score.

    A column has an issue when it holds a NULL, or it is numeric (BIGINT or
    DOUBLE) with d distinct values and d = 1, or d < 5 and d < records / 2.
    """
    records = parsed.records()
    types = infer_types(records)
    distinct = numeric_distinct(records)
    per_file = parsed.lines.groupBy("file_id").agg(F.count_if(F.col("kind") == "record").alias("kept"))
    cols = types.join(distinct, ["file_id", "position"], "left").join(per_file, "file_id", "left")
    d = F.when(F.col("inferred_type") == "BIGINT", F.col("distinct_long")).otherwise(F.col("distinct_double"))
    numeric = F.col("inferred_type").isin("BIGINT", "DOUBLE")
    issue = (F.col("missing_count") > 0) | (numeric & ((d == 1) | ((d < 5) & (d < F.col("kept") / 2))))
    issues = cols.groupBy("file_id").agg(F.count_if(issue).alias("with_issues"))
    heads = parsed.headers.select("file_id", "width")
    out = heads.join(issues, "file_id", "left")
    with_issues = F.coalesce("with_issues", F.lit(0))
    return out.select(
        "file_id",
        F.col("width").cast("int").alias("columns"),
        with_issues.cast("int").alias("columns_with_issues"),
        (F.lit(100.0) - F.lit(50.0) * with_issues / F.col("width")).alias("quality_score"),
    )
