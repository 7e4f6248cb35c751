"""Near-duplicate embeddings by randomly rotated binary codes with correction factors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.llm.graph import components, local_roots
from placeflow.llm.tables import materialize

MIN_COSINE = 0.9
# Sign bits of a code, and how many standard deviations its bounds leave on each side.
CODE_BITS = 256
BOUND_WIDTH = 5.0
# Rows of a block; two blocks are compared in one task.
BLOCK_ROWS = 2048
# A linked pair shares no table of sign bits at most this often.
MISS_RATE = 1e-4


def rotation(dims: int, bits: int = CODE_BITS) -> np.ndarray:
    """``bits`` x ``dims`` matrix with orthonormal columns, the same on every machine."""
    bits = max(bits, dims)
    square = np.random.default_rng(dims).standard_normal((bits, dims))
    return np.linalg.qr(square)[0]


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes (+1 or -1 per bit) of unit vectors, and each code's inner product with its vector."""
    turned = unit @ rotation(unit.shape[1]).T
    codes = np.where(turned >= 0, np.int8(1), np.int8(-1))
    return codes, np.abs(turned).sum(axis=1) / math.sqrt(turned.shape[1])


def estimate(codes: np.ndarray, factors: np.ndarray,
             unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of coded vectors (rows) with ``unit`` vectors (columns), estimated.

    Dividing by the stored factor removes the bias.  The second result is the half
    width of each row's confidence interval.
    """
    bits = codes.shape[1]
    directions = codes @ rotation(unit.shape[1]) / math.sqrt(bits)
    spread = np.sqrt(np.maximum(1 - factors**2, 0)) / factors / math.sqrt(max(bits - 1, 1))
    return (directions / factors[:, None]) @ unit.T, BOUND_WIDTH * spread


def table_plan(rows: int) -> tuple[int, int]:
    """Sign bits per table and number of tables for so many vectors.

    Longer keys keep buckets near a thousand rows as the data grows; the number of
    tables then follows from the chance that a pair at ``MIN_COSINE`` agrees on a bit.
    """
    agree = 1 - math.acos(MIN_COSINE) / math.pi
    width = max(4, math.ceil(math.log2(max(rows, 1) / 1000)) if rows > 1000 else 4)
    return width, math.ceil(math.log(MISS_RATE) / math.log(1 - agree**width))


def _table_keys(codes: np.ndarray, width: int, tables: int) -> np.ndarray:
    """Key of every row and table, from bits drawn for the table."""
    keys = np.zeros((len(codes), tables), dtype=np.int64)
    for table in range(tables):
        chosen = np.random.default_rng(table).choice(codes.shape[1], width, replace=False)
        keys[:, table] = (codes[:, chosen] > 0) @ (1 << np.arange(width))
    return keys


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _coder(width: int, tables: int):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
            for dims in np.unique(sizes):
                part = batch.filter(pa.array(sizes == dims))
                codes, factors = encode(_unit(_matrix(part.column("embedding"))))
                keys = _table_keys(codes, width, tables)
                packed = np.packbits(codes > 0, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("id", "copies", "embedding")),
                     pa.array([row.tobytes() for row in packed], pa.binary()), pa.array(factors),
                     pa.array(list(keys), pa.list_(pa.int64()))],
                    names=["id", "copies", "embedding", "code", "factor", "keys"])
    return code


def _comparer(width: int, tables: int):
    def compare(group: pa.Table) -> pa.Table:
        """Links between two blocks of a bucket (or inside one), in one row per vector."""
        table = group.column("table")[0].as_py()
        ids = group.column("id").to_numpy()
        copies = group.column("copies").to_numpy()
        own = group.column("own").to_numpy()
        inside = group.column("left")[0].as_py() == group.column("right")[0].as_py()
        unit = _unit(_matrix(group.column("embedding").combine_chunks()))
        packed = np.frombuffer(b"".join(group.column("code").to_pylist()), np.uint8)
        bits = np.unpackbits(packed.reshape(len(ids), -1), axis=1)[:, :max(CODE_BITS, unit.shape[1])]
        codes = bits.astype(np.int8) * 2 - 1
        factors = group.column("factor").to_numpy()
        left = np.arange(len(ids)) if inside else np.flatnonzero(own == own.min())
        right = left if inside else np.flatnonzero(own != own.min())
        near, slack = estimate(codes[left], factors[left], unit[right])
        maybe = near + slack[:, None] >= MIN_COSINE
        near, slack = estimate(codes[right], factors[right], unit[left])
        maybe &= (near + slack[:, None] >= MIN_COSINE).T
        i, j = np.nonzero(np.triu(maybe, 1) if inside else maybe)
        i, j = left[i], right[j]
        # Only pairs within the bounds are computed exactly, in stretches of bounded size.
        exact = np.concatenate([np.zeros(0, bool)] + [
            np.einsum("ij,ij->i", unit[i[k:k + 65536]], unit[j[k:k + 65536]]) >= MIN_COSINE
            for k in range(0, len(i), 65536)])
        i, j = i[exact], j[exact]
        keys = _table_keys(codes, width, tables)
        first = np.ones(len(i), dtype=bool)
        for earlier in range(table):
            first &= keys[i, earlier] != keys[j, earlier]
        i, j = i[first], j[first]  # each link counts in the first table that has it
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        some = np.flatnonzero(links)
        roots = local_roots(len(ids), i, j)
        return pa.table({"a": ids[some], "b": ids[roots[some]], "links": links[some].astype(np.int64)})
    return compare


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Links and groups of vectors whose cosine is 0.9 or more.

    ``vectors`` has ``vec_id`` (bigint) and ``embedding`` (array of float or double).  Equal vectors form
    a class and are compared once.  A random rotation turns each class into sign bits
    with a correction factor.  Some bits are the keys of several tables; vectors that
    share a key meet in blocks.  There the codes give an unbiased estimate of every
    cosine with a confidence interval, and only pairs whose interval reaches 0.9 are
    computed exactly, in double precision.  A task returns link counts and one link to
    the group's first member per vector, never all pairs.

    Returns ``vec_id``, ``n_links``, ``component_id`` (smallest reachable id, itself
    included) and ``kept`` (the vector is that one).  One row per input row, repeated
    rows included.  A vector that is null, empty, zero or has null or non-finite parts
    links with nothing.  Vectors of different lengths never link.
    """
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(x)))
    usable = (F.col("vec_id").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x))
              & (largest > 0) & (largest < float("inf")))
    rows = materialize(vectors.select(
        "vec_id", F.when(usable, F.xxhash64("embedding")).alias("key_a"),
        F.when(usable, F.xxhash64(F.lit(1), F.reverse("embedding"))).alias("key_b"), "embedding"),
        "vectors")
    classes = materialize(rows.where("key_a is not null").groupBy("key_a", "key_b")
                          .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "classes")
    width, tables = table_plan(classes.count())
    kind = rows.schema["embedding"].dataType.simpleString()
    heads = (classes.join(rows.select(F.col("vec_id").alias("id"), "embedding"), "id")
             .dropDuplicates(["id"]).select("id", "copies", "embedding"))
    coded = materialize(heads.mapInArrow(
        _coder(width, tables), f"id bigint, copies bigint, embedding {kind}, code binary, "
                               "factor double, keys array<bigint>"), "codes")
    placed = coded.select("id", F.size("embedding").alias("dims"),
                          F.posexplode("keys").alias("table", "key"))
    # Large buckets are cut into blocks; every two blocks meet in one task.
    buckets = (placed.groupBy("dims", "table", "key").agg(F.count("*").alias("members"))
               .where("members > 1")
               .withColumn("blocks", F.ceil(F.col("members") / BLOCK_ROWS).cast("int")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    meetings = (coded.withColumn("dims", F.size("embedding"))
                .select("id", "copies", "embedding", "code", "factor", "dims",
                        F.posexplode("keys").alias("table", "key"))
                .join(buckets, ["dims", "table", "key"]).withColumn("own", own)
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .withColumn("left", F.least("own", "other"))
                .withColumn("right", F.greatest("own", "other")))
    found = materialize(meetings.groupBy("dims", "table", "key", "left", "right")
                        .applyInArrow(_comparer(width, tables), "a bigint, b bigint, links bigint"),
                        "vector-links")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = components(found).withColumnRenamed("node", "id")
    of_class = (classes.join(counts, "id", "left").join(groups, "id", "left")
                .select("key_a", "key_b", F.coalesce("component", "id").alias("component_id"),
                        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (rows.select("vec_id", "key_a", "key_b").join(of_class, ["key_a", "key_b"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
