"""Whitening of embeddings with distributed block matrices.

Centred rows are indexed into blocks; the transposed matrix times the matrix
gives the scatter.  Its eigenvectors, found on the driver from one small
matrix, form the whitening matrix, and a second multiplication projects rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.storage import stored

BLOCK_ROWS = 4096
#: An eigenvalue below this share of their sum is zero but for rounding.
NOTHING = 1e-12


def with_index(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` stored with ``index``, which numbers them from 0 without a gap, and their number."""
    placed = stored(rows.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).count().orderBy("part").collect()
    before = dict(zip([r["part"] for r in sizes], np.cumsum([0, *(r["count"] for r in sizes)]).tolist(), strict=False))
    if not before:
        return placed.withColumnRenamed("place", "index"), 0
    first = F.element_at(F.create_map(*(F.lit(x).cast("long") for kv in before.items() for x in kv)), part)
    within = F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("index", first + within).drop("place"), sum(r["count"] for r in sizes)


def block_matrix(rows: DataFrame, n: int, width: int) -> BlockMatrix:
    """The arrays ``row`` of ``rows`` as a matrix of ``n`` rows, placed by ``index``."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("row").alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n, width).toBlockMatrix(BLOCK_ROWS, width)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transposed matrix times the matrix.

    The product is one block, and Python's ``multiply`` would build it in one
    task.  The Scala method takes a number of parts to split the sum over rows.
    """
    left, right = (m._java_matrix_wrapper for m in (matrix.transpose(), matrix))
    product = left.call("multiply", right._java_model, matrix.numRowBlocks)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Each vector on the leading principal components, scaled to variance one.

    ``vectors`` has ``vec_id`` and ``embedding``.  Entries are multiplied by
    ``scale`` and rounded down to whole numbers.  Mean and covariance come from
    the distinct rounded vectors, ``n`` in number, so that copies weigh nothing.
    Returns a row for each vector and component: vec_id, component (from 1, by
    falling variance), n, deviation (squared distance from the mean times n
    squared, exact; null beyond 64 bits), whitened, explained (the component's
    share of the variance) and identity_error (the largest departure of the
    whitened vectors' covariance from the identity).

    Vectors that are null or empty, hold a null or non-finite entry, or are not
    of the commonest length (of equally common ones the longest) are left out.
    Repeated rows each get their result.  A component without variance has
    ``whitened`` and ``identity_error`` null.  Other columns are ignored.
    """
    entries = F.col("embedding").cast("array<double>")
    whole = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = vectors.filter(whole & (F.size("embedding") > 0)).select(
        "vec_id", F.transform(entries, lambda c: F.floor(scale * c)).alias("x")
    )
    lengths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths["width"] if lengths else 1
    rows, total = with_index(rows.filter(F.size("x") == width))
    fitted = rows.groupBy("x").agg(F.min("index").alias("index"))
    fitted, n = with_index(fitted.select("x"))
    sums = fitted.agg(*(F.sum(F.col("x")[i]) for i in range(width))).first()
    out = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not n:
        return vectors.sparkSession.createDataFrame([], out.format(vectors.schema["vec_id"].dataType.simpleString()))

    sums = F.array(*(F.lit(s).cast("long") for s in sums))
    times_n = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(n).cast("long"), x), s))
    centred = F.zip_with("x", sums, lambda x, s: x - s / F.lit(n))
    matrix = block_matrix(fitted.select("index", centred.alias("row")), n, width)
    covariance = scatter(matrix) / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    spread = float(np.trace(covariance))
    flat = values <= NOTHING * spread
    scaled = np.where(flat, 0, axes / np.sqrt(np.where(flat, 1, values)))
    blocks = vectors.sparkSession.sparkContext.parallelize([((0, 0), Matrices.dense(*scaled.shape, scaled.T.ravel()))], 1)
    projection = BlockMatrix(blocks, width, scaled.shape[1])

    error = float(np.abs(scatter(matrix.multiply(projection)) / n - np.eye(len(values))).max())
    projected = block_matrix(rows.select("index", centred.alias("row")), total, width).multiply(projection)
    projected = projected.toIndexedRowMatrix().rows.map(lambda r: (int(r.index), r.vector.toArray().tolist()))
    projected = projected.toDF("index long, at array<double>")
    parts = [
        F.struct(F.lit(i + 1).alias("component"), (F.lit(None) if flat[i] else F.col("at")[i]).cast("double").alias("whitened"),
                 F.lit(float(v / spread) if spread else 0.0).alias("explained"))
        for i, v in enumerate(values)
    ]
    deviation = F.aggregate(times_n, F.lit(0).cast("long"), lambda s, d: F.try_add(s, F.try_multiply(d, d)))
    result = rows.select("vec_id", "index", deviation.alias("deviation")).join(projected, "index")
    return result.select("vec_id", "deviation", F.inline(F.array(*parts))).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(None if flat.any() else error).cast("double").alias("identity_error"),
    )
