"""Running totals and numbers of rows within a key without putting a whole key into one task.

``row_number().over(Window.partitionBy(key).orderBy(...))`` sends every row of a key to one task. One credit line can
hold a large share of all draws, so that task would process it alone. ``running_totals`` instead:

1. range-partitions on (key, order), which spreads a hot key over several partitions in order;
2. adds up the rows of each partition in one ordered pass (Arrow batches through ``mapInPandas``);
3. adds, for the keys that span partitions, their totals in earlier partitions. Only the first and last key of a
   partition can span, so that offset table has at most two rows per partition and is broadcast.

A row's number is the running total of ones. Results equal those of a window over the key when the order columns are
unique within the key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drawline.session import cut_lineage

_PID = "_seq_pid"
_RUN = "_seq_run_"


def _local_totals(key: str, columns: list[str]):
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        last_key = last = None
        for pdf in batches:
            if pdf.empty:
                continue
            totals = pdf.groupby(key, sort=False, dropna=False)[columns].cumsum()
            if last is not None:
                totals[pdf[key] == last_key] += last
            last_key, last = pdf[key].iloc[-1], totals.iloc[-1]
            yield pdf.assign(**{_PID: pid}, **{_RUN + c: totals[c] for c in columns})

    return add_up


def running_totals(df: DataFrame, key: str, order: list[str], columns: list[str], partitions: int | None = None) -> DataFrame:
    """Replace each of ``columns`` by its running total within ``key`` in ``order`` (ascending, NULLs first).

    A row's total includes the row itself. The columns must be 64-bit numbers without NULLs, and ``order`` must be
    unique within a key for the totals to be deterministic.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = [T.StructField(_PID, T.IntegerType()), *[T.StructField(_RUN + c, T.LongType()) for c in columns]]
    ranged = df.repartitionByRange(parts, key, *order).sortWithinPartitions(key, *order)
    local = cut_lineage(ranged.mapInPandas(_local_totals(key, columns), T.StructType(df.schema.fields + own)), spark, "sequence")

    sums = local.groupBy(_PID, key).agg(*[F.sum(c).alias(c) for c in columns])
    by_key = Window.partitionBy(key)
    before = by_key.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sums.withColumn("_spans", F.count(F.lit(1)).over(by_key))
        .where(F.col("_spans") > 1)
        .select(_PID, key, *[F.sum(c).over(before).alias(f"_before_{c}") for c in columns])
    )
    # A key spans partitions only if it is the first or last key of a partition, so the offsets have at most
    # two rows per partition: a bound set by the partition count, not by the data.
    joined = local.join(F.broadcast(offsets), [_PID, key], "left")
    totals = {c: F.col(_RUN + c) + F.coalesce(f"_before_{c}", F.lit(0)) for c in columns}
    return joined.select(*[totals.get(c, F.col(c)).alias(c) for c in df.columns])


def number_within_key(
    df: DataFrame, key: str, order: list[str], out: str = "n", partitions: int | None = None
) -> DataFrame:
    """Add column ``out``: 1, 2, ... within each ``key`` in ``order`` (ascending, NULLs first).

    ``order`` must be unique within a key for the numbering to be deterministic.
    """
    counted = running_totals(df.withColumn(out, F.lit(1).cast("long")), key, order, [out], partitions)
    return counted.withColumn(out, F.col(out).cast("int"))


def pair_with_next(numbered: DataFrame, key: str, n: str, columns: list[str], prefix: str = "next_") -> DataFrame:
    """Attach the columns of the row numbered n + 1 within the same key (NULL for the last row).

    Joining on (key, n) keeps a hot key spread across tasks, unlike ``lead`` over a key window.
    """
    nxt = numbered.select(
        F.col(key), (F.col(n) - 1).alias(n), *[F.col(c).alias(prefix + c) for c in columns]
    )
    return numbered.join(nxt, [key, n], "left")
