"""Durations written into free-text log messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeflow.functions.text import col_of

# Whole message: a prefix without digits, '|' or '.', the number (the longest
# run of digits and dots), optional white space, and a one-line remainder.
MESSAGE_PATTERN = r"^([^0-9|.]*)([0-9.]+)\s*([^\n\r]*)\z"
# A valid decimal: digits with an optional point, or a point and digits.
NUMBER_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def delay_ms(message: Column | str) -> Column:
    """Milliseconds named in a message; 0.0 for other units; null if unreadable."""
    text = col_of(message)
    matched = text.rlike(MESSAGE_PATTERN)
    number = F.regexp_extract(text, MESSAGE_PATTERN, 2)
    remainder = F.regexp_extract(text, MESSAGE_PATTERN, 3)
    valid = matched & number.rlike(NUMBER_PATTERN)
    return F.when(valid, F.when(F.lower(remainder) == F.lit("ms"),
                                number.try_cast("double")).otherwise(F.lit(0.0)))
