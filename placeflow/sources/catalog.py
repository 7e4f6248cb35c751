"""Tables of the session's catalog written by streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class CatalogTable:
    """A SQL table with one partition per micro-batch.

    A batch writes its whole partition, so a failed and replayed batch replaces what it
    wrote before and adds nothing.  ``schema`` is the table's columns in SQL; queries also
    see ``batch_id``.  An existing table of that name is used as it is.
    """

    def __init__(self, spark: SparkSession, name: str, schema: str, location: str | None = None):
        self.name = name
        place = " LOCATION '" + location.replace("'", "\\'") + "'" if location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}, batch_id BIGINT) USING parquet "
                  f"PARTITIONED BY (batch_id){place}")
        # An empty partition makes sure that the table's folder is there.  A catalog kept in
        # memory forgets partitions when the application ends, so they are looked up again.
        self.write(spark.createDataFrame([], schema), -1)
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Append ``rows`` (in the table's column order) as batch ``batch_id``, exactly once."""
        view = f"_batch_of_{self.name.replace('.', '_')}"
        rows.createOrReplaceTempView(view)
        rows.sparkSession.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION (batch_id = {int(batch_id)}) "
                              f"SELECT * FROM {view}")

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows of all batches, without ``batch_id``."""
        return spark.table(self.name).drop("batch_id")
