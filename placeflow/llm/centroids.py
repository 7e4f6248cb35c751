"""K-means over integer vectors that rescans only vectors whose bounds ran out."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.llm.tables import materialize

# Fixed-point steps of one unit of a component.
STEPS = 256
# Vectors of a block, which has heaps of its own.
BLOCK_ROWS = 4096
# Larger components would overflow exact distances.
MAX_COMPONENT = 1 << 19
# Bounds closer than this are settled by exact distances.
SLACK = 1e-5

BLOCKS = ("ids array<bigint>, vectors binary, clusters binary, keys binary, heap binary, "
          "moves array<struct<cluster: int, count: bigint, sums: array<bigint>>>")
ARROW_BLOCKS = pa.schema([
    ("ids", pa.list_(pa.int64())), ("vectors", pa.binary()), ("clusters", pa.binary()),
    ("keys", pa.binary()), ("heap", pa.binary()),
    ("moves", pa.list_(pa.struct([("cluster", pa.int32()), ("count", pa.int64()),
                                  ("sums", pa.list_(pa.int64()))])))])


class Model(NamedTuple):
    """Centroids (one row each) and how far bounds have shrunk so far, by cluster."""

    centroids: np.ndarray
    shrunk: np.ndarray


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to all centroids."""
    largest = max(int(np.abs(x).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    # Sums below 2**53 are exact in doubles too, where products are much faster.
    kind = np.float64 if 4 * x.shape[1] * largest**2 < 1 << 53 else np.int64
    x, c = x.astype(kind), centroids.astype(kind)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


class Block:
    """Vectors of one block with their clusters and the heaps of their bounds.

    The key of a vector is the gap between its lower bound on any other centroid and its
    upper bound on its own, plus what its cluster's gaps had shrunk by at that time.
    ``heap`` lists the vectors cluster by cluster with ascending keys: each cluster's part
    is a heap with its smallest gap on top.
    """

    def __init__(self, vectors: np.ndarray, clusters: np.ndarray, keys: np.ndarray, heap: np.ndarray):
        self.vectors, self.clusters, self.keys, self.heap = vectors, clusters, keys, heap

    @classmethod
    def new(cls, vectors: np.ndarray) -> "Block":
        rows = len(vectors)
        return cls(vectors, np.zeros(rows, np.int32), np.full(rows, -np.inf), np.arange(rows, dtype=np.int32))

    def expired(self, model: Model) -> np.ndarray:
        """Pop from every heap the vectors whose gap is used up."""
        sizes = np.bincount(self.clusters, minlength=len(model.shrunk))
        ends = np.cumsum(sizes)
        tops = []
        for start, end, shrunk in zip(ends - sizes, ends, model.shrunk, strict=True):
            part = self.heap[start:end]
            if end > start and self.keys[part[0]] <= shrunk + SLACK:
                tops.append(part[:np.searchsorted(self.keys[part], shrunk + SLACK, side="right")])
        return np.concatenate(tops) if tops else np.zeros(0, np.int32)

    def assign(self, model: Model) -> tuple[np.ndarray, np.ndarray]:
        """Rescan expired vectors; returns them and the clusters they had before."""
        popped = self.expired(model)
        before = self.clusters[popped]
        if len(popped):
            distances = squared_distances(self.vectors[popped], model.centroids)
            own = distances.argmin(axis=1)
            rows = np.arange(len(popped))
            upper = np.sqrt(distances[rows, own].astype(np.float64))
            distances = distances.astype(np.float64)
            distances[rows, own] = np.inf
            self.clusters[popped] = own
            self.keys[popped] = np.sqrt(distances.min(axis=1)) - upper + model.shrunk[own]
            self.heap = np.lexsort((self.keys, self.clusters)).astype(np.int32)
        return popped, before

    def distances(self, model: Model) -> np.ndarray:
        """Exact squared distance of every vector to its own centroid."""
        apart = self.vectors.astype(np.int64) - model.centroids[self.clusters]
        return (apart * apart).sum(axis=1)


def _read(batch: pa.RecordBatch, row: int, dims: int) -> Block:
    def column(name: str, kind) -> np.ndarray:
        return np.frombuffer(batch.column(name)[row].as_buffer(), kind).copy()
    return Block(column("vectors", np.int32).reshape(-1, dims), column("clusters", np.int32),
                 column("keys", np.float64), column("heap", np.int32))


def _write(ids: pa.Array, block: Block, moves: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"ids": ids.to_pylist(), "vectors": block.vectors.tobytes(), "moves": moves,
          "clusters": block.clusters.tobytes(), "keys": block.keys.tobytes(),
          "heap": block.heap.tobytes()}], ARROW_BLOCKS)


def _pack(dims: int, rows: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                flat = part.column("x").flatten().to_numpy(zero_copy_only=False)
                yield _write(part.column("vec_id"), Block.new(flat.astype(np.int32).reshape(-1, dims)), [])
    return pack


def _round(model: Model, first: bool):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clusters, dims = model.centroids.shape
        for batch in batches:
            for row in range(batch.num_rows):
                block = _read(batch, row, dims)
                popped, before = block.assign(model)
                after = block.clusters[popped]
                moved = np.ones(len(popped), bool) if first else after != before
                sums = np.zeros((clusters, dims), np.int64)
                counts = np.bincount(after[moved], minlength=clusters).astype(np.int64)
                np.add.at(sums, after[moved], block.vectors[popped[moved]])
                if not first:
                    counts -= np.bincount(before[moved], minlength=clusters)
                    np.subtract.at(sums, before[moved], block.vectors[popped[moved]])
                changed = np.union1d(after[moved], before[moved])
                yield _write(batch.column("ids")[row].values, block, [
                    {"cluster": int(c), "count": int(counts[c]), "sums": sums[c].tolist()}
                    for c in changed])
    return assign


def _last(model: Model):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = _read(batch, row, model.centroids.shape[1])
                block.assign(model)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[row].values, pa.array(block.clusters),
                     pa.array(block.distances(model))], names=["vec_id", "cluster", "distance"])
    return assign


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64,
                    seed: str = "2", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Lloyd's k-means in exact integer arithmetic.

    ``vectors`` has ``vec_id`` (bigint) and ``embedding`` (array of float or double);
    other columns are ignored.  A component x counts as floor(256 x).  The first centroids are the
    vectors whose SHA-256 of ``seed:vec_id`` is smallest.  In each round every vector goes to
    the nearest centroid (ties: the smaller number), and a centroid that has vectors becomes the
    floor of their mean.  After the last round vectors are assigned once more.

    A vector keeps its cluster unseen for as long as its bounds prove it: after each round
    the gap between them shrinks by how far the centroids moved.  Every block keeps its
    gaps in one heap per cluster, pops those that are used up and rescans only them.
    Blocks are written to the shared folder after each round; the driver sees centroids only.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia``
    and ``centroid`` (its components), a row per row of the input.  Left out are vectors that are null, have
    other than ``dims`` components, or have one that is null, not finite or beyond 2**19.
    With fewer vectors than ``clusters``, each starts a cluster.
    """
    usable = ((F.size("embedding") == dims)
              & F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < MAX_COMPONENT)))
    kept = vectors.where(usable).select("vec_id", F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("int")).alias("x"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = [row.x for row in kept.orderBy(order.asc_nulls_last(), "x").limit(clusters).collect()]
    if not start:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, "
                "inertia bigint, centroid array<bigint>")
    model = Model(np.array(start, dtype=np.int64), np.zeros(len(start)))
    sums, counts = np.zeros_like(model.centroids), np.zeros(len(start), np.int64)
    blocks = kept.mapInArrow(_pack(dims, block_rows), BLOCKS)
    for turn in range(rounds):
        blocks = materialize(blocks.mapInArrow(_round(model, turn == 0), BLOCKS), "clustered")
        moves = blocks.select(F.explode("moves").alias("m")).groupBy("m.cluster").agg(
            F.sum("m.count").alias("count"), *(F.sum(F.col("m.sums")[i]).alias(f"s{i}") for i in range(dims)))
        for row in moves.collect():
            counts[row[0]] += row[1]
            sums[row[0]] += np.array(row[2:], np.int64)
        centroids = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], model.centroids)
        drift = np.sqrt(((centroids - model.centroids).astype(np.float64) ** 2).sum(axis=1))
        others = np.array([np.delete(drift, c).max(initial=0) for c in range(len(drift))])
        model = Model(centroids, model.shrunk + drift + others)
    placed = materialize(blocks.mapInArrow(_last(model), "vec_id bigint, cluster int, distance bigint"),
                         "distances")
    inertia = {r.cluster: r.total for r in placed.groupBy("cluster").agg(
        F.sum("distance").alias("total")).collect()}
    totals = vectors.sparkSession.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), model.centroids[c].tolist()) for c in inertia],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    # One row per cluster.
    return placed.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
