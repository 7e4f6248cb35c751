"""Hadoop SequenceFiles of text keys and text values.

SequenceFiles have no DataFrame reader or writer, so these two functions go
through the RDD API; each task converts its own partition of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEXT = "org.apache.hadoop.io.Text"


def write_sequence_file(pairs: DataFrame, path: str, key: str = "key", value: str = "value") -> None:
    """Write (key, value) rows as Text/Text; nulls are written as empty text."""
    rows = pairs.select(key, value).rdd.map(
        lambda r: ("" if r[0] is None else str(r[0]), "" if r[1] is None else str(r[1])))
    rows.saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a Text/Text SequenceFile back as (key, value) strings."""
    rdd = spark.sparkContext.sequenceFile(path, TEXT, TEXT)
    return spark.createDataFrame(rdd, "key string, value string")
