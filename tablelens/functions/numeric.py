"""Text-to-number conversion.

Spark's `try_cast` is too lenient for uploaded text: it reads "1d" and
"1f" as 1.0. These patterns decide what counts as a number, and the
casts below only convert values that match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits, surrounding white space allowed.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"

# Optional sign, digits with an optional point, optional exponent; or the
# special values inf and nan in any case. Surrounding white space allowed.
DECIMAL_PATTERN = r"^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|nan))\s*$"

# The boolean spellings a loader without options recognises.
BOOLEAN_TRUE = ["True", "TRUE", "true"]
BOOLEAN_FALSE = ["False", "FALSE", "false"]


def is_integer_text(c: Column) -> Column:
    return c.rlike(INTEGER_PATTERN)


def is_decimal_text(c: Column) -> Column:
    return c.rlike(DECIMAL_PATTERN)


def is_boolean_text(c: Column) -> Column:
    return c.isin(BOOLEAN_TRUE + BOOLEAN_FALSE)


def text_to_double(c: Column) -> Column:
    """DOUBLE value of numeric text; NULL for NULL or non-numeric text."""
    return F.when(is_decimal_text(c), F.trim(c).try_cast("double"))


def text_to_long(c: Column) -> Column:
    return F.when(is_integer_text(c), F.trim(c).try_cast("bigint"))


def text_to_whole_number(c: Column) -> Column:
    """Integer text as DECIMAL(38,0), which holds whole numbers beyond BIGINT."""
    return F.when(is_integer_text(c), F.trim(c).try_cast("decimal(38,0)"))


def text_to_boolean(c: Column) -> Column:
    return F.when(c.isin(BOOLEAN_TRUE), F.lit(True)).when(c.isin(BOOLEAN_FALSE), F.lit(False))


def strict_text_to_double(c: Column, name: str) -> Column:
    """DOUBLE value of numeric text; a non-numeric value fails the job, naming the column."""
    bad = c.isNotNull() & ~is_decimal_text(c)
    message = F.concat(F.lit(f"column {name!r} holds a non-numeric value: "), c)
    return F.when(bad, F.raise_error(message)).otherwise(text_to_double(c))
