"""Shared column expressions and table helpers of the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.session import run_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Bytes that end a word: ASCII characters other than letters and digits.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A word between white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a result to the shared folder and read it back.

    Later uses read the files instead of repeating the work, the files survive a
    lost executor, and Spark knows their size when it chooses a join.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; texts of ASCII characters take the faster built-in."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def words(text: Column) -> Column:
    """Lower-cased words of letters, digits and non-ASCII characters; null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def once(column: Column) -> Column:
    """Generate a column as a row of its own, so that later expressions that use it
    many times (inside array functions) do not repeat its computation."""
    return F.explode(F.array(column))


def gram_hash(array: str, start: str, length: int) -> str:
    """SQL for the 64-bit hash of ``length`` consecutive words; words past the end
    are left out of the hash."""
    return "xxhash64(" + ", ".join(f"get({array}, {start} + {k})" for k in range(length)) + ")"
