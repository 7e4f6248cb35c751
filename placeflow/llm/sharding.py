"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeflow.llm.tables import materialize

MAX_SHARD_BYTES = 64 * 1024 * 1024
# Hash bits examined in one pass over the rows still without a shard.
STEP_BITS = 12
HASH_BITS = 60


def _prefix(bits: Column | int) -> Column:
    """The leading bits of the 60-bit key, as text of zeros and ones."""
    return F.substring("bits", F.lit(1), F.lit(bits) if isinstance(bits, int) else bits)


def shard_directory(keys: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """The directory: hash prefixes of the shards, with their bytes and rows.

    ``keys`` has ``bits`` (hash bits as text) and ``bytes``.  A bucket splits on its next bit only
    while it is over the limit.  Bytes per prefix of ``STEP_BITS`` more bits are summed
    first; the sums of all shorter prefixes come from those, and a shard is the
    shortest prefix that fits.  Buckets still too large take more bits in another
    pass.  Rows of equal hash cannot be parted: they stay one shard at full depth.
    """
    done, depth, rest = [], 0, keys
    while True:
        deepest = min(depth + STEP_BITS, HASH_BITS)
        cells = materialize(rest.groupBy(_prefix(deepest).alias("cell"))
                            .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")),
                            "cells")
        sums = (cells.select(F.explode(F.sequence(F.lit(depth), F.lit(deepest))).alias("depth"),
                             "cell", "bytes", "rows")
                .groupBy(F.expr("substring(cell, 1, depth)").alias("shard"), "depth")
                .agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")))
        fits = (F.col("bytes") <= max_bytes) | (F.col("depth") == HASH_BITS)
        sums = sums.withColumn("fits", fits)
        parent = sums.where(~F.col("fits")).select(F.col("shard").alias("parent"))
        # A shard fits while the prefix one bit shorter does not.
        top = F.col("depth") == depth
        shards = (sums.where("fits").join(
            parent, (F.expr("substring(shard, 1, depth - 1)") == F.col("parent"))
            & ~top, "left")
            .where(top | F.col("parent").isNotNull()).select("shard", "depth", "bytes", "rows"))
        done.append(materialize(shards, "shards"))
        large = materialize(sums.where(~F.col("fits") & (F.col("depth") == deepest))
                            .select(F.col("shard").alias("large")), "large")
        if large.isEmpty():
            break
        rest = rest.join(large, _prefix(deepest) == F.col("large"), "left_semi")
        depth = deepest + 1
    directory = done[0]
    for more in done[1:]:
        directory = directory.unionByName(more)
    return directory


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """The shard of every document, by ``doc_id``, so that shards stay within ``max_bytes``.

    Returns ``doc_id``, ``bytes`` (of the text; 0 for null), ``shard`` (a hash prefix,
    empty if one shard holds everything), ``shard_bytes`` and ``shard_rows``.  One row per input
    row.  A text over the limit ends as a shard of its own; rows that repeat an id stay
    together, even over the limit.  Other columns are ignored.
    """
    key = F.lpad(F.bin(F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HASH_BITS)), HASH_BITS, "0")
    keys = materialize(docs.select("doc_id", key.alias("bits"),
                                   F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                                   .alias("bytes")), "keys")
    directory = shard_directory(keys, max_bytes)
    depths = [r[0] for r in directory.select("depth").distinct().collect()]
    directory = directory.select("shard", F.col("bytes").alias("shard_bytes"),
                                 F.col("rows").alias("shard_rows"))
    # At most one prefix of a key is a shard, so one hash join over the depths in use.
    return (keys.select("doc_id", "bytes", F.explode(F.array(*(_prefix(d) for d in sorted(depths))))
                        .alias("shard"))
            .join(directory, "shard")
            .select("doc_id", "bytes", "shard", "shard_bytes", "shard_rows"))


def write_shards(docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES) -> None:
    """Write the documents with one folder per shard (``shard=...``), each by one task."""
    shards = assign_shards(docs.select("doc_id", "text"), max_bytes)
    shards = shards.select(F.col("doc_id").alias("id"), "shard").distinct()
    (docs.join(shards, F.col("doc_id").eqNullSafe(F.col("id"))).drop("id")
     .withColumn("shard", F.concat(F.lit("s"), "shard"))
     .repartition("shard").write.partitionBy("shard").parquet(path))
