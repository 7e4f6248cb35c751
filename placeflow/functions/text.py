"""Text rules shared by the record parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional point (or a
# point and digits), optional exponent.  NaN, Infinity and hex are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An optionally signed run of ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_chars(c: Column | str, chars: str) -> Column:
    """Remove any of ``chars`` from both ends."""
    return F.btrim(col_of(c), F.lit(chars))


def trim_blank(c: Column | str) -> Column:
    """Trim spaces and tabs from both ends."""
    return trim_chars(c, " \t")


def empty_as_null(c: Column | str) -> Column:
    return F.nullif(col_of(c), F.lit(""))


def fields(c: Column | str, sep: str) -> Column:
    """Split at every literal ``sep`` and keep trailing empty fields."""
    return F.split(col_of(c), "\\Q" + sep + "\\E", -1)


def strict_decimal(c: Column | str) -> Column:
    """The double of a finite decimal literal, else null."""
    text = col_of(c)
    parsed = text.try_cast("double")
    ok = text.rlike(DECIMAL_PATTERN) & ~F.isnan(parsed) & (F.abs(parsed) < float("inf"))
    return F.when(ok, parsed)


def strict_int(c: Column | str) -> Column:
    """The 32-bit integer of an optionally signed digit run, else null."""
    text = col_of(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
