"""Principal outstanding at points in time, rebuilt from the daily principal movement of each loan.

"Principal before day d" is the sum of a loan's deltas with ``accounting_date < d`` (strict), 0 when there are none.
A booking on the cutoff day does not count, so two draws on the same day see the same balance.

Two shapes:

* a few cutoffs per loan held in columns (six draw dates, thirty anniversaries): join the daily frame to the
  cutoffs on loan_id and take one conditional sum per cutoff, in the same shuffle as the join;
* any number of cutoffs per loan held in rows (every draw of a loan): an as-of lookup. Cutoffs are reduced to
  distinct (loan, day) pairs by the caller, interleaved with the daily rows, and a running sum per loan is read at each
  cutoff. Both inputs have at most one row per loan and calendar day, so the per-loan window stays bounded however many
  draws or bookings a loan has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawline.functions.columns import month_offset, observed_as_of
from drawline.sources.tables import TOTAL

N_MONTHS = 30


def sum_before(cutoff: Column) -> Column:
    """Conditional sum of the daily delta over days strictly before the cutoff; 0.00 when none qualify."""
    return F.sum(F.when(F.col("accounting_date") < cutoff, F.col("delta")).otherwise(F.lit(0).cast(TOTAL))).cast(
        TOTAL
    )


def principal_at_columns(
    daily: DataFrame, cutoffs: DataFrame, columns: dict[str, Column], carry: list[str] | None = None
) -> DataFrame:
    """Per loan in both frames, one balance column per named cutoff expression over the cutoffs' columns.

    ``carry`` names per-loan columns of ``cutoffs`` to keep. A NULL cutoff gives 0.00, as the comparison falls to
    the zero branch. The aggregate groups on the join key, so it runs in the join's shuffle.
    """
    joined = daily.select("loan_id", "accounting_date", "delta").join(cutoffs, "loan_id", "inner")
    return joined.groupBy("loan_id", *(carry or [])).agg(
        *[sum_before(expr).alias(name) for name, expr in columns.items()]
    )


def principal_before(daily: DataFrame, cutoffs: DataFrame, cutoff: str = "cutoff", out: str = "principal_before"):
    """The cutoffs rows of loans in the daily frame, with column ``out``: the principal before ``cutoff``.

    It is 0.00 for a NULL cutoff or when nothing was booked before. Cutoffs are interleaved with the loan's daily rows,
    cutoffs first on a tie so that same-day bookings are excluded, and a running sum is read at each cutoff. The daily
    frame is read once, for the balances and for which loans it has.
    """
    moves = daily.select(
        "loan_id",
        F.col("accounting_date").alias(cutoff),
        F.lit(1).alias("_booked"),
        F.when(F.col("accounting_date").isNotNull(), F.col("delta")).alias("_delta"),
    )
    loan = Window.partitionBy("loan_id")
    until = loan.orderBy(cutoff, "_booked").rowsBetween(Window.unboundedPreceding, 0)
    return (
        cutoffs.withColumn("_booked", F.lit(0))
        .unionByName(moves, allowMissingColumns=True)
        .withColumns({
            out: F.coalesce(F.sum("_delta").over(until), F.lit(0)).cast(TOTAL),
            "_ledgered": F.max("_booked").over(loan) == 1,
        })
        .where((F.col("_booked") == 0) & F.col("_ledgered"))
        .drop("_booked", "_delta", "_ledgered")
    )


def principal_before_day(daily: DataFrame, day: str) -> DataFrame:
    """Every loan of the daily frame with its principal before one day (0.00 when nothing qualifies)."""
    return daily.groupBy("loan_id").agg(sum_before(F.lit(day).cast("date")).alias("principal"))


def running_balance(daily: DataFrame) -> DataFrame:
    """Per loan and posting day: the day's delta and the closing principal (all deltas up to that day)."""
    w = Window.partitionBy("loan_id").orderBy("accounting_date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        daily.where(F.col("accounting_date").isNotNull())
        .select(
            "loan_id",
            "accounting_date",
            F.col("delta").cast(TOTAL).alias("day_delta"),
            F.sum("delta").over(w).cast(TOTAL).alias("closing_principal"),
        )
    )


def anniversary(first_funding: Column, m: int) -> Column:
    return month_offset(first_funding, m)


def principal_by_month(
    daily: DataFrame, anchors: DataFrame, as_of: str | None, n_months: int = N_MONTHS
) -> DataFrame:
    """Per loan of both frames, principal before each of n_months monthly anniversaries of ``funding1``.

    principal_after_m is NULL unless the anniversary is strictly before as_of (today when None); all are NULL
    without a dated first draw.
    """
    first = F.col("funding1")
    sums = principal_at_columns(
        daily,
        anchors.select("loan_id", "funding1"),
        {f"_s{m}": anniversary(first, m) for m in range(1, n_months + 1)},
        carry=["funding1"],
    )
    return sums.select(
        "loan_id",
        *[
            F.when(observed_as_of(anniversary(first, m), as_of), F.col(f"_s{m}")).cast(TOTAL).alias(
                f"principal_after_{m}"
            )
            for m in range(1, n_months + 1)
        ],
    )
