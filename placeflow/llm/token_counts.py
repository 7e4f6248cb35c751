"""Token counts of documents in flat token files without an index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeflow.llm.tables import materialize


def read_flat_files(spark: SparkSession, path: str) -> DataFrame:
    """Flat token files (``*.bin``) of a folder as blocks, one block per file.

    Write long corpora as several files: Spark reads each file into one row.
    """
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(path)
            .select(F.col("path").alias("file"), F.lit(0).cast("long").alias("block"), "content"))


def count_tokens(blocks: DataFrame, end_id: int, id_type: str = "<u2") -> DataFrame:
    """Documents of flat token files and their lengths.

    ``blocks`` has ``file``, ``block`` (its order in the file) and ``content``: bytes of
    little-endian ids of ``id_type``.  A document runs up to and with the next ``end_id``,
    across blocks if need be.  Each block is searched for the end id as one array; a
    running sum over the blocks' sizes and a running maximum over their last ends then
    place every end in its file.

    Returns ``file``, ``document`` (number in the file, from 0), ``start`` (first id) and
    ``n_tokens`` (with the end id).  Ids after a file's last end id form a last document
    without one.  Null and empty blocks add nothing.  A block that cuts an id in two raises ``ValueError``.
    """
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends = [], []
            for content in batch.column("content"):
                ids = np.frombuffer(content.as_buffer() if content.is_valid else b"", id_type)
                sizes.append(len(ids))
                ends.append(np.flatnonzero(ids == end_id) + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("block"), pa.array(sizes, pa.int64()),
                 pa.array(ends, pa.list_(pa.int64()))], names=["file", "block", "size", "ends"])

    found = materialize(blocks.select("file", "block", "content").mapInArrow(
        searched, "file string, block bigint, size bigint, ends array<bigint>"), "ends")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file")
    offset = F.coalesce(F.sum("size").over(before), F.lit(0))
    places = (found.select("file", "block", "size", F.size("ends").alias("count"),
                           F.try_element_at("ends", F.lit(-1)).alias("last"))
              .withColumn("offset", offset)
              .withColumn("end", F.col("offset") + F.col("last"))
              .select("file", "block", "offset",
                      F.coalesce(F.sum("count").over(before), F.lit(0)).alias("documents"),
                      F.coalesce(F.max("end").over(before), F.lit(0)).alias("open"),
                      F.max(F.col("offset") + F.col("size")).over(whole).alias("file_size"),
                      F.coalesce(F.max("end").over(whole), F.lit(0)).alias("file_end"),
                      F.sum("count").over(whole).alias("file_documents")))
    closed = (found.select("file", "block", "ends").join(places, ["file", "block"])
              .select("file", "offset", "documents", "open", "ends",
                      F.posexplode("ends").alias("i", "end"))
              .select("file", (F.col("documents") + F.col("i")).alias("document"),
                      F.when(F.col("i") == 0, F.col("open"))
                      .otherwise(F.col("offset") + F.get("ends", F.col("i") - 1)).alias("start"),
                      (F.col("offset") + F.col("end")).alias("end")))
    tail = (places.where("file_end < file_size").select(
        "file", F.col("file_documents").alias("document"), F.col("file_end").alias("start"),
        F.col("file_size").alias("end")).distinct())
    return closed.unionByName(tail).select("file", "document", "start",
                                           (F.col("end") - F.col("start")).alias("n_tokens"))
