"""Batch writers: delimited files and SQL tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# CSV options that survive a round trip: RFC-style doubled quotes, no
# whitespace trimming, and records spanning lines.  Nulls are written as
# nothing and empty strings as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def write_csv(df: DataFrame, path: str, sep: str = ",", single_file: bool = False,
              mode: str = "errorifexists") -> None:
    """Write CSV with a header; ``single_file`` writes exactly one part file.

    The rows are computed in parallel and only the final write runs as one
    task (``repartition(1)``, not ``coalesce(1)``, which would pull the whole
    computation into that task).  Use it only for outputs handed on as one file.
    An existing ``path`` is an error unless ``mode`` says otherwise.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).options(**CSV_OPTIONS).option("sep", sep).csv(path)


# When reading, a bare empty field maps to this marker and then to null,
# while a quoted "" stays an empty string.
_NULL_MARKER = "\u0000null\u0000"


def read_csv_exact(spark: SparkSession, path: str, schema: StructType | str,
                   sep: str = ",") -> DataFrame:
    """Read CSV written by ``write_csv`` back with an explicit schema."""
    return (spark.read.options(**CSV_OPTIONS).option("sep", sep).schema(schema)
            .option("nullValue", _NULL_MARKER).option("emptyValue", "")
            .option("enforceSchema", "false").csv(path))


def write_jdbc(df: DataFrame, url: str, table: str, partitions: int = 3,
               properties: dict[str, str] | None = None, mode: str = "append") -> None:
    """Append rows to a SQL table, one connection per partition."""
    df.repartition(partitions).write.jdbc(url, table, mode=mode, properties=properties or {})
