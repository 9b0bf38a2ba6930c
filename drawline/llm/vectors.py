"""Vectors as whole numbers of steps, so that sums, distances and equality of vectors are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: Column | str) -> Column:
    """True for arrays without null, NaN or infinite entries, empty ones included; never null."""
    entry = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < entry, F.lit(False))), F.lit(False))


def in_steps(vector: Column | str, steps: int = 64, shift: int = 0, most: int = 1 << 40) -> Column:
    """Each entry x as the whole number floor(steps * x) + shift.

    Numbers of steps beyond ``most`` count as ``most``, with their sign, because larger ones would not leave room for
    exact sums of squares.
    """
    bound = F.lit(float(most))

    def whole(x: Column) -> Column:
        return F.floor(F.greatest(F.least(x.cast("double") * steps, bound), -bound)).cast("bigint") + shift

    return F.transform(vector, whole)
