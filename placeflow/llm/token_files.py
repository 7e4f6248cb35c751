"""Token files: ids of a corpus in document order, compressed in blocks that stand alone."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeflow.llm.range_coder import decode_blocks, encode_blocks
from placeflow.llm.tables import materialize
from placeflow.llm.tokens import piece_encoder

# Bytes of text in one segment of a file, about; a longer document is a segment of its own.
SEGMENT_BYTES = 8 << 20

SEGMENTS = ("part int, segment bigint, n_ids bigint, doc_ids array<bigint>, "
            "lengths array<bigint>, data binary")


def _runs(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive rows of about ``size`` bytes of text, as (first, count)."""
    total = np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + size, side="right")))
        yield first, last - first
        first = last


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the token ids of ``docs`` (``doc_id`` bigint, ``text``) to a new folder.

    Documents are dealt to files by ranges of ``doc_id`` and sorted within; each is
    closed by ``end_id``.  A file is a Parquet table of segments: the documents' ids and lengths, and
    their token ids coded by :func:`placeflow.llm.range_coder.encode_blocks`.  Spark
    commits whole files, so a lost task leaves none behind.  Null and empty texts have
    the end id only; null ids come first; repeated rows are documents of their own.
    """
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, segment = piece_encoder(tokenizer_file), 0
        for batch in batches:
            texts = batch.column("text")
            for first, count in _runs(texts, SEGMENT_BYTES):
                ids, lengths = encoder.encode(texts.slice(first, count), end_id)
                yield pa.RecordBatch.from_pylist([{
                    "part": batch.column("part")[0].as_py(), "segment": segment, "n_ids": len(ids),
                    "doc_ids": batch.column("doc_id").slice(first, count).to_pylist(),
                    "lengths": lengths.tolist(), "data": encode_blocks(ids)}], pa.schema([
                        ("part", pa.int32()), ("segment", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        ("data", pa.binary())]))
                segment += 1

    (docs.select("doc_id", "text").repartitionByRange(F.col("doc_id").asc_nulls_first())
     .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
     .select("doc_id", "text", F.spark_partition_id().alias("part"))
     .mapInArrow(coded, SEGMENTS).write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian 32-bit integers)."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_blocks(row["data"]).astype("<u4")
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                checks = [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends, strict=True)]
                same = np.ones(len(lengths), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(same * row["part"], pa.int32()), pa.array(same * row["segment"]),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(ends - lengths),
                     pa.array(lengths), pa.array(checks, pa.int64())],
                    names=["part", "segment", "doc_id", "place", "n_tokens", "ids_crc32"])

    segments = spark.read.schema(SEGMENTS).parquet(path)
    before = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    # Written first, so that Spark knows its size and plans one pass of decoding.
    offsets = materialize(segments.select(
        "part", "segment", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("offset")), "offsets")
    return (segments.mapInArrow(decoded, "part int, segment bigint, doc_id bigint, place bigint, "
                                         "n_tokens bigint, ids_crc32 bigint")
            .join(offsets, ["part", "segment"])
            .select("doc_id", (F.col("offset") + F.col("place")).alias("start"), "n_tokens",
                    "ids_crc32"))
