"""Whitening of embeddings with Spark's distributed block matrices.

Entries are rounded down to steps of a fixed size, so that counts and sums are exact whole numbers. The
distinct vectors are centred and indexed into a block matrix; its transpose times itself is
their scatter, whose eigenvectors are found on the driver (one row and column per dimension). A second block matrix, of
all rows, is multiplied by the whitening matrix, which gives every row uncorrelated components of
variance one.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.ranks import ordered_places
from claimflow.session import new_run_dir

STEPS = 256  # per unit
BLOCK_ROWS = 1024
LEAST_VARIANCE = 1e-12  # share of the largest variance below which a component is constant


def _indexed(rows: DataFrame, vector: Column) -> IndexedRowMatrix:
    vectors = rows.select(F.col("place").alias("index"), array_to_vector(vector).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"))


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of ``matrix`` times itself; row blocks are multiplied in many tasks and then added up."""
    blocks = matrix._java_matrix_wrapper._java_model
    parts = max(1, matrix.numRowBlocks // 8)
    product = BlockMatrix(blocks.transpose().multiply(blocks, parts), matrix.colsPerBlock, matrix.colsPerBlock)
    return product.toLocalMatrix().toArray()


def whitened_vectors(spark: SparkSession, vectors: DataFrame, components: int = 4) -> DataFrame:
    """The first whitened components of every vector, one row each.

    ``vectors``: ``vec_id`` long (unique) and ``embedding``, an array of float or double. An entry ``c`` counts as
    ``floor(256 c)``. Mean and covariance (divisor ``n``) are those of the ``n`` distinct vectors, so copies have
    no weight. Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n``, ``deviation`` (squared distance
    from the mean times the square of ``n``; null beyond the range of a long), ``whitened``, ``explained`` (share of the
    total variance) and ``identity_error`` (how far the covariance of the whitened components is from the identity).

    Vectors that are null, empty or hold a null or non-finite entry are left out, and so are those that
    differ in length from most others. Vectors have as many components as dimensions at most; one in which all are
    equal is zero. Repeated rows are kept, other columns are ignored, an empty table gives an empty result.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    run = new_run_dir(spark, "whitening")
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS))
    vectors.filter(finite & (F.size("embedding") > 0)).select("vec_id", steps.alias("x")).write.parquet(f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    size = lengths["length"]
    rows = rows.filter(F.size("x") == size).withColumn("all", F.lit(0))

    fitted = ordered_places(spark, rows.select("all", "x").distinct(), "all", ["x"])
    n = fitted.count()
    summed = fitted.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("sum"))
    sums = F.lit([row["sum"] for row in summed.orderBy("at").collect()])
    # n times the distance from the mean, in whole numbers.
    apart = F.zip_with("x", sums, lambda value, total: F.lit(n) * value - total)
    centred = F.transform(apart, lambda value: value / n)

    matrix = _indexed(fitted, centred).toBlockMatrix(BLOCK_ROWS, size).cache()
    covariance = scatter(matrix) / n
    variances, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    varied = variances > LEAST_VARIANCE * max(variances[0], 0)
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, variances, 1)), 0)
    whitening = DenseMatrix(size, len(variances), (axes * scale).ravel(order="F"))
    whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), whitening)], 1), size, len(variances))
    found = scatter(matrix.multiply(whitening)) / n
    error = float(np.abs(found - np.diag(varied.astype(float))).max())

    rows = ordered_places(spark, rows, "all", ["vec_id"])
    projected = _indexed(rows, centred).toBlockMatrix(BLOCK_ROWS, size).multiply(whitening).toIndexedRowMatrix()
    projected = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    shares = F.lit((variances * varied / max(np.trace(covariance), np.finfo(float).tiny)).tolist())
    wide = "decimal(38,0)"
    deviation = F.aggregate(apart, F.lit(0).cast(wide), lambda total, value: (total + (value.cast("decimal(19,0)") * value.cast("decimal(19,0)")).cast(wide)).cast(wide))
    measured = rows.select("place", "vec_id", deviation.try_cast("long").alias("deviation"))
    joined = measured.join(projected.select(F.col("index").alias("place"), vector_to_array("vector").alias("values")), "place")
    return joined.select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
