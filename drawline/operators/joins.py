"""Join helpers: size-checked broadcast and first/last-match lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def estimated_bytes(df: DataFrame) -> int:
    """Spark's size estimate of df's optimized plan: an upper bound derived from the input files' sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_bounded(df: DataFrame, max_bytes: int) -> DataFrame:
    """Mark df for broadcast only if its estimated size is at most max_bytes; otherwise leave the join alone.

    The estimate comes from the sizes of compressed files, so rows in memory may take several times as much; the
    bound leaves room for that. A table that grows past it is joined by a shuffle.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


# The four lookup tables are fixed in size (tens of rows, a few kilobytes of Parquet).
LOOKUP_MAX_BYTES = 8 * 1024 * 1024


def lookup(df: DataFrame) -> DataFrame:
    """A lookup table, broadcast after its size check."""
    return broadcast_bounded(df, LOOKUP_MAX_BYTES)


def first_match(child: DataFrame, key: str, order: str, values: list[str], where: Column | None = None) -> DataFrame:
    """Per key, the values of the qualifying child row with the lowest ``order`` (one row per key with a match).

    An aggregate with partial aggregation before the shuffle, so a hot key costs one row per map task.
    """
    rows = child if where is None else child.where(where)
    picked = F.min(F.struct(F.col(order).alias("_o"), *[F.col(v) for v in values]))
    return rows.groupBy(key).agg(picked.alias("_m")).select(key, *[F.col(f"_m.{v}").alias(v) for v in values])

