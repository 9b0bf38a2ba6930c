"""Whitened embeddings: principal components with equal variance, from distributed block matrices.

The rows, centred on their mean, become a block matrix A. A-transposed times A is their scatter, which is as wide as a
vector and so fits the driver, where its eigenvectors are found. Multiplying A by the eigenvectors, each divided by its
standard deviation, gives coordinates that are uncorrelated and have variance 1.

Each distinct vector counts once in the mean and the scatter, so copies don't pull the components towards them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drawline.llm.vectors import finite
from drawline.session import cut_lineage

BLOCK_ENTRIES = 1 << 22  # 32 MB of doubles
LEAST_ROWS = 1024  # rows of a block, unless vectors are very wide


def _numbered(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Write df with a column ``_at`` that numbers its rows from 0, and return it with the number of rows."""
    own = F.monotonically_increasing_id()  # the partition, and in the lower 33 bits the place in it
    written = cut_lineage(df.select("*", (own / (1 << 33)).cast("int").alias("_part"), (own % (1 << 33)).alias("_at")), df.sparkSession, name)
    first, total = [], 0
    for part, rows in written.groupBy("_part").count().orderBy("_part").collect():  # one row per partition
        first.append((part, total))
        total += rows
    places = F.broadcast(df.sparkSession.createDataFrame(first, "_part int, _first bigint"))
    return written.join(places, "_part").withColumn("_at", F.col("_at") + F.col("_first")).drop("_part", "_first"), total


@dataclass
class Mean:
    """The mean of n vectors of whole numbers, kept exactly as their sums."""

    n: int
    sums: list[int]

    def deviation(self, x: Column) -> Column:
        """The squared distance between n * x and the sums; null where it exceeds a 64-bit number."""
        apart = F.zip_with(x, F.lit(self.sums), lambda a, s: F.try_subtract(F.try_multiply(a, F.lit(self.n).cast("bigint")), s.cast("bigint")))
        return F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))

    def centred(self, x: Column) -> Column:
        """x minus the mean. The whole part of the mean is taken off first, so that a large mean costs no digits."""
        whole = F.lit([s // self.n for s in self.sums])
        rest = F.lit([s % self.n / self.n for s in self.sums])
        return F.zip_with(F.zip_with(x, whole, lambda a, b: (a - b).cast("double")), rest, lambda a, b: a - b)


def _mean(vectors: DataFrame, n: int) -> Mean:
    entries = vectors.select(F.posexplode("_x").alias("i", "x"))
    sums = entries.groupBy("i").agg(F.sum(F.col("x").cast("decimal(19,0)")).alias("s")).orderBy("i")
    return Mean(n, [int(r["s"]) for r in sums.collect()])  # one row per dimension


def _blocks(numbered: DataFrame, mean: Mean, n: int) -> BlockMatrix:
    """The centred vectors as blocks of rows."""
    dims, tasks = len(mean.sums), numbered.sparkSession.sparkContext.defaultParallelism
    rows = max(1, min(max(LEAST_ROWS, n // (4 * tasks)), BLOCK_ENTRIES // dims))
    vectors = numbered.select("_at", array_to_vector(mean.centred(F.col("_x"))).alias("_v"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "_v"), n, dims).toBlockMatrix(rows, dims)


def _scatter(a: BlockMatrix) -> np.ndarray:
    """A-transposed times A, as a local matrix.

    All products of blocks add up to one block. Spark splits such a sum over tasks if it is told into how many parts;
    only the Scala method has that argument.
    """
    parts = max(1, min(a.numRowBlocks, int(SparkSession.active().conf.get("spark.sql.shuffle.partitions"))))
    own = a._java_matrix_wrapper
    product = BlockMatrix(own.call("transpose").multiply(own._java_model, parts), a.colsPerBlock, a.colsPerBlock)
    return product.toLocalMatrix().toArray()


def _times(spark: SparkSession, a: BlockMatrix, b: np.ndarray) -> BlockMatrix:
    block = Matrices.dense(*b.shape, b.ravel(order="F"))
    return a.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), *b.shape))


def whiten(table: DataFrame, vector: str, components: int = 16) -> DataFrame:
    """Project the vectors of ``table`` on their first principal components, each scaled to variance 1.

    ``vector`` names an array of whole numbers (see ``vectors.in_steps``). Returns a row per row of ``table`` with

    * ``row``: the row itself, as a struct;
    * ``n``: the number of distinct vectors, which are those that the components are fitted to;
    * ``deviation``: the squared distance between n times the vector and the sum of the distinct vectors, exactly;
      null where it exceeds 64 bits;
    * ``whitened``: the coordinates, by falling variance of their components;
    * ``explained``: the share of all variance that each component had;
    * ``identity_error``: how far the covariance of the coordinates is from the identity matrix, measured over the
      distinct vectors as the largest absolute difference of an entry.

    Left out are rows whose vector is null, has null entries, or has another length than most vectors (of lengths that
    are equally frequent, the smallest counts). A component without variance has null coordinates, and so have all
    components if there is only one distinct vector. Repeated rows stay. An empty table gives an empty one.
    """
    spark = table.sparkSession
    usable = table.select(F.struct("*").alias("row"), F.col(vector).alias("_x")).where(finite("_x"))
    lengths = usable.groupBy(F.size("_x").alias("dims")).count().where("dims > 0")
    usual = lengths.orderBy(F.desc("count"), "dims").first()
    usable = usable.where(F.size("_x") == (usual["dims"] if usual else -1))
    rows, n_rows = _numbered(usable, "vectors")
    if not n_rows:
        return rows.selectExpr(
            "row", "0L n", "0L deviation", "array(0D) whitened", "array(0D) explained", "0D identity_error"
        )
    distinct, n = _numbered(rows.select("_x").distinct(), "distinct-vectors")
    mean = _mean(distinct, n)
    fitted = _blocks(distinct, mean, n)
    covariance = _scatter(fitted) / n
    variance, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    variance, directions = variance[::-1][:components], directions[:, ::-1][:, :components]
    total = float(np.trace(covariance))
    live = variance > max(total, 1.0) * len(covariance) * np.finfo(float).eps
    scaled = np.where(live, directions / np.sqrt(np.where(live, variance, 1.0)), 0.0)

    of_whitened = _scatter(_times(spark, fitted, scaled)) / n
    error = float(np.abs(of_whitened - np.diag(live.astype(float))).max())
    projected = _times(spark, _blocks(rows, mean, n_rows), scaled).toIndexedRowMatrix()
    # As a DataFrame, the rows stay in the JVM.
    found = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    found = found.select(F.col("index").alias("_at"), vector_to_array("vector").alias("_w"))
    shares = [float(v) / total if total else 0.0 for v in np.maximum(variance, 0.0)]
    return rows.join(found, "_at").select(
        "row",
        F.lit(n).cast("bigint").alias("n"),
        mean.deviation(F.col("_x")).alias("deviation"),
        F.zip_with("_w", F.lit(live.tolist()), lambda w, ok: F.when(ok, w)).alias("whitened"),
        F.lit(shares).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
