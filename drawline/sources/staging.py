"""Staged tables and written results.

A staged table is an intermediate result that several later results read. It is written once and read back; writing it
(rather than caching it) cuts the lineage and keeps it when an executor is lost.

Each run of a job writes to a new folder. If the job was given an ``out`` folder, the run's folder lies in it, and a
small log there names the run once all its tables are written. Readers take the newest named run. So a rerun replaces
the tables for them, a run that fails half way is never read, and no file is changed or removed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawline.session import scratch_path

RUNS = "_runs"


@contextmanager
def run_folder(spark: SparkSession, job: str, out: str | None = None) -> Iterator[str]:
    """A new folder for one run: in ``out``, whose current run it becomes at the end, or under the checkpoint root."""
    if out is None:
        yield scratch_path(spark, f"output-{job}")
        return
    run = f"run-{uuid.uuid4().hex[:12]}"
    yield f"{out.rstrip('/')}/{run}"
    done = spark.range(0, 1, 1, 1).select(F.lit(time.time_ns()).alias("finished"), F.lit(run).alias("run"))
    done.write.mode("append").parquet(f"{out.rstrip('/')}/{RUNS}")


def current_run(spark: SparkSession, out: str) -> str:
    """The folder of the newest finished run in ``out``."""
    runs = spark.read.parquet(f"{out.rstrip('/')}/{RUNS}")
    return f"{out.rstrip('/')}/{runs.agg(F.max_by('run', 'finished')).first()[0]}"


def stage_table(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Write df as ``{folder}/{name}`` (which must not exist yet) and register it as a temporary view ``name``."""
    path = f"{folder.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    staged = df.sparkSession.read.parquet(path)
    staged.createOrReplaceTempView(name)
    return staged


def staged_table(spark: SparkSession, name: str, folder: str) -> DataFrame | None:
    """The table that a run staged as ``name``; None if it staged no such table."""
    try:
        return spark.read.parquet(f"{folder.rstrip('/')}/{name}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def export_result(df: DataFrame, path: str, sort_within: list[str] | None = None) -> int:
    """Write a result as Parquet to a new folder and return its row count as written."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path).count()
