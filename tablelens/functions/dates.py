"""Dates stored as text.

Uploaded and exported tables keep dates as strings in a few layouts.
A string reads as a date only when it has exactly one of the accepted
layouts and names a real calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: (regular expression guarding the shape, Spark pattern).
DATE_LAYOUTS = {
    "iso": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    "day_first": (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
    "compact": (r"^[0-9]{8}$", "yyyyMMdd"),
}


def parse_text_date(c: Column, layouts: tuple[str, ...] = ("iso", "day_first", "compact")) -> Column:
    """DATE for text in one of `layouts` naming a real day, else NULL."""
    options = []
    for name in layouts:
        shape, pattern = DATE_LAYOUTS[name]
        options.append(F.when(c.rlike(shape), F.try_to_date(c, pattern)))
    return F.coalesce(*options)


def trim_all(c: Column) -> Column:
    """Remove surrounding white space of any kind (Spark's trim only removes spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
