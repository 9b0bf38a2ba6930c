"""Carrying the rows of a caller's table through an operator, whatever its columns are called."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def wrapped(docs: DataFrame) -> DataFrame:
    """(row, doc): a 64-bit key of each row's doc_id and text, and the row itself. Rows alike in both share the key."""
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), F.struct("*").alias("doc"))


def unwrapped(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, from the column doc."""
    return rows.select(*[F.col("doc")[c].alias(c) for c in docs.columns])
