"""Whitening of embeddings: projections with unit variance and without correlation."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.session import new_run_dir

BLOCK_ROWS = 1024
# Variances below this share of the largest are rounding errors.
LEAST_VARIANCE = 1e-9


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    good = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    return vector.isNotNull() & F.coalesce(good, F.lit(False))


def _blocks(rows: DataFrame, width: int) -> BlockMatrix:
    """Rows (`index`, `row`) as a matrix in blocks."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("row").alias("vector")), "vector")
    return IndexedRowMatrix(vectors, numCols=width).toBlockMatrix(BLOCK_ROWS, width)


def _without_components(rows: DataFrame) -> DataFrame:
    none = F.array().cast("array<double>")
    return rows.select("*", none.alias("whitened"), none.alias("explained"), F.lit(0.0).alias("identity_error"))


def _scatter(matrix: BlockMatrix, splits: int) -> np.ndarray:
    """The matrix, transposed, times itself; row blocks are dealt to `splits` tasks that add up their products."""
    wrapped = matrix.transpose()._java_matrix_wrapper
    product = wrapped.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whitened(vectors: DataFrame, id_col: str, vector_col: str, components: int = 32) -> DataFrame:
    """Projects vectors on their principal components, each scaled to variance 1.

    One row for each vector that is there and all finite, null and repeated
    ids included: its `id`; the number `n` of these vectors; `offsets`, n times
    the vector less the sum of all vectors, exact for integers; `whitened`,
    its values on at most `components` principal components, by falling
    variance; and, alike in all rows, `explained`, each component's share of
    the variance, and `identity_error`, the largest difference between the
    covariance of `whitened` and the identity.

    Components without variance are left out, so equal vectors have none. An
    empty table gives an empty result; other columns are not looked at.
    Vectors of different lengths raise an error.
    """
    spark = vectors.sparkSession
    path = new_run_dir(spark, "whitening")
    # A row's number holds its task in the upper 31 bits and its place there in the lower 33.
    vectors.where(finite(F.col(vector_col))).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.monotonically_increasing_id().alias("number")
    ).write.parquet(f"{path}/vectors")
    stored = spark.read.parquet(f"{path}/vectors")
    in_task = F.col("number").bitwiseAND(F.lit((1 << 33) - 1))
    task = F.shiftright("number", 33)
    found = stored.agg(F.count("*"), F.min(F.size("vector")), F.max(F.size("vector")), F.max(in_task)).first()
    n, width, longest, last = found
    if width != longest:
        raise ValueError(f"vectors have between {width} and {longest} entries")
    if not n or not width:
        return _without_components(stored.select("id", F.lit(n or 0).cast("long").alias("n"), F.col("vector").alias("offsets")))
    sums = F.array(*map(F.lit, stored.agg(*(F.sum(F.col("vector")[i]) for i in range(width))).first()))
    # Each task's rows fill blocks of their own; missing rows count as zeros.
    rows_a_task = (last // BLOCK_ROWS + 1) * BLOCK_ROWS
    indexed = stored.select(
        "id",
        (task * rows_a_task + in_task).alias("index"),
        F.lit(n).alias("n"),
        F.transform("vector", lambda c, i: c * n - F.get(sums, i)).alias("offsets"),
    )
    centred = _blocks(indexed.select("index", F.transform("offsets", lambda c: c.cast("double") / n).alias("row")), width)
    splits = max(spark.sparkContext.defaultParallelism, n // (64 * BLOCK_ROWS))
    variances, directions = np.linalg.eigh(_scatter(centred, splits) / n)
    variances, directions = variances[::-1], directions[:, ::-1]
    kept = min(components, int((variances > LEAST_VARIANCE * variances[0]).sum())) if variances[0] > 0 else 0
    if not kept:
        return _without_components(indexed.drop("index"))
    whitening = DenseMatrix(width, kept, (directions[:, :kept] / np.sqrt(variances[:kept])).ravel("F"))
    projection = BlockMatrix(spark.sparkContext.parallelize([((0, 0), whitening)], 1), width, kept)
    projected = callMLlibFunc("getIndexedRows", centred.multiply(projection).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    projected.select("index", vector_to_array("vector").alias("whitened")).write.parquet(f"{path}/projected")
    projected = spark.read.parquet(f"{path}/projected")
    covariance = _scatter(_blocks(projected.select("index", F.col("whitened").alias("row")), kept), splits) / n
    return indexed.join(projected, "index").select(
        "id",
        "n",
        "offsets",
        "whitened",
        F.array(*(F.lit(float(v)) for v in variances[:kept] / variances.sum())).alias("explained"),
        F.lit(float(np.abs(covariance - np.eye(kept)).max())).alias("identity_error"),
    )
