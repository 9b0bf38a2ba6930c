"""Session settings that the jobs rely on, and the shared folder for staged tables."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job wants: adaptive execution with skew-join splitting (a master credit line holds a tenth of the
# ledger) and UTC dates. Small partitions are merged up to 16 MB only: ledger rows take some twenty times as much memory in
# a sort as they do in a shuffle file, and a task may sort several times.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Settings that can only be given when the session is built. Call-site capture for DataFrame error messages is off:
# it costs a JVM round trip per column expression, and the wide reports build hundreds of them.
BUILDER_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply RECOMMENDED_CONF to a running session (BUILDER_CONF must be passed to the session builder)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Staged tables, lineage cuts and stream checkpoints live there, so they survive the loss of an executor. The
    setting must point at storage every executor can reach; it is never replaced by a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running drawline jobs")
        # A local session has one machine, so its own temporary folder is shared by every task.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="drawline-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one intermediate result of this run."""
    return f"{checkpoint_root(spark)}/drawline-scratch/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, spark: SparkSession, name: str):
    """Write df to the shared checkpoint folder and read it back.

    Used where a result is read more than once and must be identical each time (for example a range-partitioned
    numbering whose offsets are computed from the same rows), and to keep long plans short.
    """
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
