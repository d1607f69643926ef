"""Questions put to all uploaded CSV files at once.

Each file has its own columns, in its own order, of types that only its own
values decide. These operators find columns by their normalised names, decide
types on all kept records of a file, and answer for every file in one job.
What a file or value could not contribute is reported, never dropped silently.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.dates import parse_text_date, trim_all
from tablelens.functions.numeric import is_decimal_text, text_to_boolean, text_to_double
from tablelens.operators.quantiles import exact_quantiles
from tablelens.sources.uploads import ParsedUploads, infer_types
from tablelens.workspace import cut_lineage

COMPARISONS = {">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le, "==": operator.eq}

# Columns of the layout that most uploads share, and how each is converted.
SALES_LAYOUT = {"id": None, "qty": text_to_double, "price": text_to_double, "note": None, "day": lambda c: parse_text_date(c, ("iso", "day_first")), "ok": text_to_boolean}


def _normalised_headers(parsed: ParsedUploads) -> DataFrame:
    return parsed.headers.select("file_id", F.transform("header", lambda name: F.lower(trim_all(name))).alias("columns"))


def column_types(parsed: ParsedUploads) -> DataFrame:
    """Name, inferred type and missing count of every header position, also in files without records, whose columns are DOUBLE."""
    places = parsed.headers.select("file_id", F.posexplode("names").alias("place", "column_name")).select("file_id", (F.col("place") + 1).cast("int").alias("position"), "column_name")
    decided = infer_types(parsed.records()).drop("column_name")
    known = places.join(decided, ["file_id", "position"], "left")
    return known.select("file_id", "position", "column_name", F.coalesce("inferred_type", F.lit("DOUBLE")).alias("inferred_type"), F.coalesce("missing_count", F.lit(0)).cast("long").alias("missing_count"))


def profile_columns(parsed: ParsedUploads, threshold: float = 1.5) -> DataFrame:
    """Missing values, statistics and interquartile outliers of every column of every file.

    Values of BIGINT and DOUBLE columns are read as numbers; NaN counts as
    missing, infinity as a value. Without values, count, sum and outliers are
    0 and the other statistics null. Other types have a missing count alone.
    """
    types = cut_lineage(column_types(parsed), "upload-column-types")
    numeric = types.where(F.col("inferred_type").isin("BIGINT", "DOUBLE")).select("file_id", "position")
    read = parsed.records().where("value IS NOT NULL").join(numeric, ["file_id", "position"])
    numbers = cut_lineage(read.select("file_id", "position", text_to_double(F.col("value")).alias("number")), "upload-numbers")
    present = numbers.where(~F.isnan("number"))
    key = ["file_id", "position"]
    facts = numbers.groupBy(*key).agg(F.count_if(F.isnan("number")).alias("nan"))
    stats = present.groupBy(*key).agg(*[getattr(F, name)("number").alias(name) for name in ("count", "avg", "min", "max", "sum")])
    quartiles = exact_quantiles(present, "number", [0.25, 0.75], by=key, names=["q1", "q3"])
    finite = (F.abs("q1") < float("inf")) & (F.abs("q3") < float("inf"))
    reach = threshold * (F.col("q3") - F.col("q1"))
    fences = quartiles.where(finite).select(*key, (F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high"))
    outliers = present.join(fences, key).where("number < low OR number > high").groupBy(*key).agg(F.count(F.lit(1)).alias("outliers"))
    joined = types.join(facts, key, "left").join(stats, key, "left").join(outliers, key, "left")
    is_numeric = F.col("inferred_type").isin("BIGINT", "DOUBLE")
    zero = lambda name, kind: F.when(is_numeric, F.coalesce(name, F.lit(0))).cast(kind).alias(name)
    missing = (F.col("missing_count") + F.coalesce("nan", F.lit(0))).alias("missing_count")
    return joined.select(*key, "column_name", "inferred_type", missing, zero("count", "long"), F.col("avg").alias("mean"), "min", "max", zero("sum", "double"), zero("outliers", "long"))


def _kept_with_headers(parsed: ParsedUploads) -> DataFrame:
    return parsed.lines.where("kind = 'record'").select("file_id", "line_no", "values").join(_normalised_headers(parsed), "file_id")


def _value(name: str) -> Column:
    """The value of the column called `name` in a record with its normalised `columns`; null if there is none."""
    return F.try_element_at("values", F.nullif(F.array_position("columns", name), F.lit(0)).cast("int"))


def filter_uploads(parsed: ParsedUploads, conditions: Sequence[tuple[str, str, float]]) -> tuple[DataFrame, DataFrame]:
    """Records that meet every numeric condition (column, comparison, number), and the files that cannot be asked.

    Text is compared by the number it stands for; null and NaN meet nothing.
    Whether a column is numeric is decided on all kept records of the file, so
    the order of conditions changes nothing. Files that lack a column, have it
    twice or hold other text in it give no rows, but are reported with
    `column_name` and `reason`. Returned values are text as loaded.
    """
    names = list(dict.fromkeys(name for name, _, _ in conditions))
    kept = _kept_with_headers(parsed).select("file_id", "line_no", *[_value(name).alias(name) for name in names])
    text = kept.groupBy("file_id").agg(*[F.bool_or(~is_decimal_text(F.col(name))).alias(name) for name in names])
    files = _normalised_headers(parsed).join(text, "file_id", "left")

    def reason(name: str) -> Column:
        times = F.size(F.filter("columns", lambda column: column == name))
        return F.when(times == 0, "no such column").when(times > 1, "more than one such column").when(F.col(name), "not numeric")

    problems = F.array(*[F.struct(F.lit(name).alias("column_name"), reason(name).alias("reason")) for name in names])
    judged = cut_lineage(files.select("file_id", F.filter(problems, lambda p: p["reason"].isNotNull()).alias("problems")), "upload-columns")
    number = {name: text_to_double(F.col(name)) for name in names}
    met = [~F.isnan(number[name]) & COMPARISONS[comparison](number[name], F.lit(float(limit))) for name, comparison, limit in conditions]
    rows = kept.join(judged.where(F.size("problems") == 0).select("file_id"), "file_id", "left_semi")
    for condition in met:
        rows = rows.where(condition)
    return rows, judged.select("file_id", F.explode("problems").alias("problem")).select("file_id", "problem.*")


def combine_uploads(parsed: ParsedUploads, layout: dict = SALES_LAYOUT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One typed table of all files that have exactly the columns of `layout`, in any order.

    Returns the table (`file_id`, `line_no` and the columns), every value that
    its conversion lost (`file_id`, `line_no`, `column_name`, `text`), and the
    files left out with their `columns`. `layout` names each column's
    conversion, or None for text.
    """
    fits = F.array_sort("columns") == F.array(*[F.lit(name) for name in sorted(layout)])
    text = _kept_with_headers(parsed).where(fits).select("file_id", "line_no", *[_value(name).alias(name) for name in layout])
    typed = {name: convert(F.col(name)) if convert else F.col(name) for name, convert in layout.items()}
    lost = [F.when(F.col(name).isNotNull() & typed[name].isNull(), F.struct(F.lit(name).alias("column_name"), F.col(name).alias("text"))) for name, convert in layout.items() if convert]
    losses = text.select("file_id", "line_no", F.explode(F.filter(F.array(*lost), lambda loss: loss.isNotNull())).alias("loss"))
    combined = text.select("file_id", "line_no", *[column.alias(name) for name, column in typed.items()])
    return combined, losses.select("file_id", "line_no", "loss.*"), _normalised_headers(parsed).where(~fits)
