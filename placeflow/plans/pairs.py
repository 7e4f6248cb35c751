"""Key-value and general table jobs: pairs from text lines, SequenceFile round
trips, keyed concatenation, global sorts and means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.operators import records, tables
from placeflow.session import run_dir
from placeflow.sources.hadoop import read_sequence_file, write_sequence_file
from placeflow.sources.tables import read_table, split_key_value


def key_value_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-file lines split at their first tab into key and value."""
    return split_key_value(read_table(spark, data_dir, "point_lines"), "line", "\t")


def lines_to_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address lines as (first comma field, second comma field)."""
    return records.lines_to_pairs(read_table(spark, data_dir, "address_lines", ["line"]))


def sequence_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the address-line pairs as a SequenceFile and read them back."""
    path = run_dir(spark, "pairs-seqfile")
    write_sequence_file(lines_to_pairs(spark, data_dir), path)
    return read_sequence_file(spark, path)


def _status_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "orders", ["o_orderkey", "o_custkey", "o_orderstatus"])


def concat_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's order statuses in order-key order, no separator."""
    return tables.concat_by_key(_status_pairs(spark, data_dir), "o_custkey", "o_orderstatus",
                                "o_orderkey", out="statuses")


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """(o_custkey, o_orderstatus) pairs sorted globally by customer key."""
    pairs = _status_pairs(spark, data_dir).select(
        F.col("o_custkey").alias("key"), F.col("o_orderstatus").alias("value"), "o_orderkey")
    return tables.sort_by_key(pairs, "key", tie="o_orderkey")


def mean_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, count and mean of the sites' median income."""
    return tables.mean_value(read_table(spark, data_dir, "demographics", ["median_income"]),
                             "median_income")


# ----------------------------------------------------------------------------
# The same results in DuckDB SQL.

KEY_VALUE_LINES_SQL = """
SELECT CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS value
FROM point_lines
"""

LINES_TO_PAIRS_SQL = """
SELECT string_split(line, ',')[1] AS key,
       CASE WHEN len(string_split(line, ',')) > 1 THEN string_split(line, ',')[2] END AS value
FROM address_lines
"""

SEQUENCE_FILE_ROUNDTRIP_SQL = """
SELECT string_split(line, ',')[1] AS key,
       CASE WHEN len(string_split(line, ',')) > 1 THEN string_split(line, ',')[2] ELSE '' END AS value
FROM address_lines
"""

CONCAT_BY_KEY_SQL = """
SELECT o_custkey, coalesce(string_agg(o_orderstatus, '' ORDER BY o_orderkey), '') AS statuses
FROM orders GROUP BY o_custkey
"""

SORT_BY_KEY_SQL = "SELECT o_custkey AS key, o_orderstatus AS value FROM orders"

MEAN_VALUE_SQL = """
SELECT sum(median_income) AS total, CAST(count(median_income) AS BIGINT) AS n,
       sum(median_income) / nullif(count(median_income), 0) AS mean
FROM demographics
"""
