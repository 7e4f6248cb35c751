"""Whitening of embeddings with distributed block matrices."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeflow.llm.tables import materialize

# Fixed-point steps of one unit of a component.
STEPS = 256
# Rows of a matrix block.
BLOCK_ROWS = 1024
# Blocks of rows that one task of a scatter product multiplies, about.
BLOCKS_PER_TASK = 16
# Share of the variance below which a direction counts as having none.
NO_VARIANCE = 1e-12

WHITENED = ("vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, "
            "explained double, identity_error double")


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Number all rows from 0 without gaps, in column ``name``.

    Rows are counted per file part, so only one number per part is ever in one place.
    """
    placed = materialize(df.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_part", F.shiftright("_row", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return placed.join(parts, "_part").withColumn(
        name, F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1)).drop("_row", "_part", "_before")


def scatter(rows: BlockMatrix) -> np.ndarray:
    """Transposed rows times rows; the sum over row blocks is split among tasks."""
    splits = max(1, -(-rows.numRowBlocks // BLOCKS_PER_TASK))
    # PySpark's own multiply() does not pass on the number of splits.
    product = rows.transpose()._java_matrix_wrapper.call(
        "multiply", rows._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Whitened coordinates of every vector along the directions of largest variance.

    ``vectors`` has ``vec_id`` (bigint) and ``embedding`` (array of float or double);
    other columns are ignored.  A component c counts as x = floor(256 c).  Sums, covariance and directions come
    from the n different x vectors, each once.  Their centred rows are indexed into a block
    matrix, whose product with its transpose gives the covariance; its eigenvectors,
    divided by their standard deviation, then multiply the blocks to project all rows.

    Returns per vector and component, numbered from 1 by falling variance: ``vec_id``,
    ``component``, ``n``, ``deviation`` (exact sum over dimensions of (n x - sum)^2),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error`` (largest distance
    of the whitened covariance from the identity).  Left out are vectors that are null or
    empty, hold null or non-finite entries, or have another length than most (of two
    equally frequent lengths the greater counts).  Where a direction has no
    variance, ``whitened`` is null; where none has, ``explained`` is too.
    """
    spark = vectors.sparkSession
    finite = (F.size("embedding") > 0) & F.forall(
        "embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    rows = materialize(vectors.where(finite).select("vec_id", F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * STEPS)).alias("x")), "fixed-point")
    lengths = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None:
        return spark.createDataFrame([], WHITENED)
    dims = lengths.dims
    rows = rows.where(F.size("x") == dims)
    fit = materialize(numbered(rows.select("x").distinct(), "index"), "fit-list")
    n, *sums = fit.agg(F.count("*"), *(F.sum(F.col("x")[i]) for i in range(dims))).first()

    total = F.array(*(F.lit(s) for s in sums))
    scaled = F.zip_with("x", total, lambda x, s: x * F.lit(n) - s)
    centred = fit.select("index", array_to_vector(
        F.transform(scaled, lambda d: d.cast("double") / n)).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, dims)
    blocks = matrix.toBlockMatrix(BLOCK_ROWS, dims)
    covariance = scatter(blocks) / n
    values, directions = np.linalg.eigh(covariance)
    trace, shown = float(np.trace(covariance)), min(components, dims)
    values, directions = values[::-1][:shown], directions[:, ::-1][:, :shown]
    sizes = np.where(values > NO_VARIANCE * trace, values, np.inf)
    weights = DenseMatrix(dims, shown, (directions / np.sqrt(sizes)).ravel(order="F"))
    projector = BlockMatrix(spark.sparkContext.parallelize([((0, 0), weights)], 1), dims, shown)
    projected = callMLlibFunc("getIndexedRows", blocks.multiply(projector).toIndexedRowMatrix()
                              ._java_matrix_wrapper._java_model)
    projected = materialize(projected.select("index", vector_to_array("vector").alias("w")), "whitened")

    real = [c for c in range(shown) if np.isfinite(sizes[c])]
    pairs = [(a, b) for a in real for b in real if a <= b]
    spread = projected.agg(*(F.covar_pop(F.col("w")[a], F.col("w")[b]) for a, b in pairs)).first() \
        if pairs else []
    error = max((abs(v - (a == b)) for v, (a, b) in zip(spread, pairs, strict=True)), default=None)

    exact = F.transform(scaled, lambda d: d.cast("decimal(19,0)"))
    deviation = F.aggregate(exact, F.lit(0).cast("decimal(38,0)"),
                            lambda total, d: (total + d * d).cast("decimal(38,0)"))
    each = F.array(*(F.struct(
        F.lit(c + 1).alias("component"),
        (F.col("w")[c] if c in real else F.lit(None).cast("double")).alias("whitened"),
        F.lit(float(values[c] / trace) if trace > 0 else None).cast("double").alias("explained"))
        for c in range(shown)))
    placed = fit.join(projected, "index").select("x", deviation.alias("deviation"), each.alias("each"))
    return (rows.join(placed, "x").select("vec_id", "deviation", F.explode("each").alias("e"))
            .select("vec_id", "e.component", F.lit(n).cast("bigint").alias("n"), "deviation",
                    "e.whitened", "e.explained", F.lit(error).cast("double").alias("identity_error")))
