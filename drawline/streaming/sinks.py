"""A keyed table on plain Parquet that is only ever appended to, for streaming results and incremental merges.

A merge writes the rows that changed, once, in a folder of their own version; keys to be removed are written with a
mark. Nothing in the table is read or rewritten. A small log beside the data (``{path}/_log``) names the version after
its rows are written, so a merge that fails before that leaves files that no reader sees, and a repeated merge gives
the same table. Readers take the newest logged row of each key.

Old rows stay on storage until a retention step removes them. One writer per table is assumed, as with one stream per
output folder.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VERSION = "_version"
REMOVED = "_removed"
LOG = "_log"
_NOTHING_THERE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _log(spark: SparkSession, path: str) -> DataFrame | None:
    """The logged versions; None before the first merge. Any other failure to read them is an error."""
    try:
        return spark.read.parquet(f"{path.rstrip('/')}/{LOG}")
    except AnalysisException as error:
        if error.getCondition() in _NOTHING_THERE:
            return None
        raise


def upsert_by_key(
    batch: DataFrame, path: str, keys: list[str], replaced: DataFrame | None = None, keep: str | None = None
) -> None:
    """Merge ``batch`` into the table at ``path``: rows with the same key are replaced, others are kept.

    ``replaced`` optionally names keys to remove unless the batch has them (for example entries whose corrected version
    no longer qualifies for the table). Where the batch itself holds such keys, ``keep`` names its column that is false for
    them. A key has one row in a batch.
    """
    spark = batch.sparkSession
    rows = batch.withColumn(REMOVED, F.lit(False) if keep is None else ~F.col(keep))
    if keep is not None:
        rows = rows.drop(keep)
    if replaced is not None:
        rows = rows.unionByName(replaced.select(*keys).distinct().withColumn(REMOVED, F.lit(True)), allowMissingColumns=True)
    log = _log(spark, path)
    newest = log.agg(F.max(VERSION)).first()[0] if log is not None else 0
    version = max(time.time_ns() // 1000, newest + 1)
    rows.write.mode("append").parquet(f"{path.rstrip('/')}/{VERSION}={version}")
    done = spark.range(0, 1, 1, 1).select(F.lit(version).cast("long").alias(VERSION), F.array(*map(F.lit, keys)).alias("keys"))
    done.write.mode("append").parquet(f"{path.rstrip('/')}/{LOG}")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's current rows."""
    log = _log(spark, path)
    if log is None:
        raise FileNotFoundError(f"no merged rows at {path}")
    keys = log.orderBy(F.col(VERSION).desc()).first()["keys"]
    rows = spark.read.parquet(path).withColumn(VERSION, F.col(VERSION).cast("long")).join(log.select(VERSION), VERSION, "left_semi")
    newest = Window.partitionBy(*keys).orderBy(F.col(VERSION).desc(), REMOVED)
    # Rows of a key are brought together first. Otherwise Spark also sorts them before the shuffle, to drop older rows there,
    # and few keys have several rows in one task.
    rows = rows.repartition(*keys).withColumn("_place", F.row_number().over(newest)).where((F.col("_place") == 1) & ~F.col(REMOVED))
    return rows.drop("_place", VERSION, REMOVED)
