"""Batch readers for Parquet tables and delimited text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placeflow.session import pin_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """One Parquet table of a data folder; ``columns`` prunes the scan.

    The tables hold UTC wall times, so the session time zone is pinned to UTC:
    dates, hours and formatted times then read the stored wall time as is.
    """
    pin_utc(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_csv(spark: SparkSession, path: str, sep: str = ",",
             schema: StructType | str | None = None) -> DataFrame:
    """Delimited file with a header; types inferred only without a schema."""
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_headerless(spark: SparkSession, path: str, names: Sequence[str],
                    sep: str = ",", options: dict[str, str] | None = None) -> DataFrame:
    """Delimited file without header whose columns are named by position."""
    df = spark.read.options(**options or {}).option("sep", sep).option("header", False).csv(path)
    renames = {f"_c{i}": name for i, name in enumerate(names)}
    return df.withColumnsRenamed(renames)


def read_lines(spark: SparkSession, path: str, folder_column: str | None = None) -> DataFrame:
    """One row per text line, column ``value``.

    With ``folder_column`` the files lie in folders ``<folder_column>=<text>``, and that
    text becomes a string column beside the line.
    """
    if folder_column is None:
        return spark.read.text(path)
    return spark.read.schema(f"value string, `{folder_column}` string").text(path)


def split_key_value(lines: DataFrame, col: str = "value", sep: str = "\t") -> DataFrame:
    """Split each line at its first ``sep``: key before it, the rest after it.

    A line without the separator is all key with an empty value.  Nothing is
    trimmed.
    """
    pattern = "\\Q" + sep + "\\E"
    parts = F.split(F.col(col), pattern, 2)
    return lines.select(
        F.get(parts, 0).alias("key"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("value"),
    )


def read_key_value_text(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Text file of ``key<sep>value`` lines, as Hadoop's key-value input reads it."""
    return split_key_value(read_lines(spark, path), "value", sep)


def read_catalog_table(spark: SparkSession, name: str, view: str | None = None,
                       cache: bool = False, required: Sequence[str] = ()) -> DataFrame:
    """A catalog table, optionally named as a temporary view and cached.

    ``required`` columns are checked up front, so a job fails before it runs
    rather than halfway through.
    """
    df = spark.table(name)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    if cache:
        df = df.cache()
    if view:
        df.createOrReplaceTempView(view)
    return df
