"""What credit lines are worth: their cash flows, discounted to the day of the first one.

A flow's discount is taken against a fixed day and the loan's own start is put in afterwards, so that one aggregate gives
both the start and the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawline.operators.balances import N_MONTHS
from drawline.operators.movements import delta, is_cash_flow, loan_movements, money_in, money_out
from drawline.operators.survival import whole_months_between
from drawline.sources.tables import TOTAL, LendingTables

EPOCH = "2020-01-01"


def _growth(rate: float, later: Column, earlier: Column) -> Column:
    return F.pow(F.lit(1.0 + rate), F.datediff(later, earlier) / 365)


def daily_cash_flows(t: LendingTables, as_of: str) -> DataFrame:
    """Per loan and posting day before ``as_of``: money in and out, the number of cash flow rows, and the principal moved."""
    return loan_movements(t, as_of, money_in=money_in(), money_out=money_out(), flows=is_cash_flow().cast("int"), delta=delta())


def loan_npv(daily: DataFrame, rate: float, as_of: str) -> DataFrame:
    """Per loan with cash flows: its start, the sums, and their net present value without and with what is still owed."""
    epoch, day = F.lit(EPOCH).cast("date"), F.lit(as_of).cast("date")
    net = (F.col("money_in") - F.col("money_out")).cast("double")
    loans = daily.groupBy("loan_id").agg(
        F.min(F.when(F.col("flows") > 0, F.col("period"))).alias("start"),
        F.sum("money_in").cast(TOTAL).alias("received"),
        F.sum("money_out").cast(TOTAL).alias("paid_out"),
        F.sum(net / _growth(rate, F.col("period"), epoch)).alias("_value"),
        F.sum("delta").cast("double").alias("_owed"),
    )
    npv = F.col("_value") * _growth(rate, F.col("start"), epoch)
    return loans.where(F.col("start").isNotNull()).select(
        "loan_id", "start", "received", "paid_out", npv.alias("npv"), (npv + F.col("_owed") / _growth(rate, day, F.col("start"))).alias("npv_if_repaid")
    )


def new_line_npv(daily: DataFrame, terms: DataFrame, rate: float, as_of: str, n_months: int = N_MONTHS) -> DataFrame:
    """What a line is worth per unit of credit limit after each of its first months, as a mean over lines of every age.

    A line counts for the months that it has completed by ``as_of``. Each movement is placed once, in the month of the
    line's life when it happened; a line's principal is taken out again after its last completed month.
    """
    day = F.lit(as_of).cast("date")
    limits = terms.where("original_credit_limit > 0").select("loan_id", F.col("original_credit_limit").cast("double").alias("_limit"))
    started = daily.where("flows > 0").groupBy("loan_id").agg(F.min("period").alias("start")).join(limits, "loan_id")
    lines = started.withColumn("_last", F.least(whole_months_between(F.col("start"), day), F.lit(n_months))).where("_last > 0")
    # Principal moved before the first cash flow is owed from the first month on.
    m = F.when(F.col("period") < F.col("start"), 1).otherwise(whole_months_between(F.col("start"), F.col("period")) + 1)
    sums = [(F.sum(c).cast("double") / F.col("_limit")).alias(c) for c in ("money_in", "money_out", "delta")]
    moved = daily.join(lines, "loan_id").withColumn("m", m).where("m <= _last").groupBy("loan_id", "_limit", "_last", "m").agg(*sums)
    none = F.lit(0.0)
    leaves = F.struct((F.col("_last") + 1).alias("m"), none.alias("money_in"), none.alias("money_out"), (-F.col("delta")).alias("delta"))
    months = moved.select(F.inline(F.array(F.struct("m", "money_in", "money_out", "delta"), leaves))).groupBy("m").agg(
        *[F.sum(c).alias(c) for c in ("money_in", "money_out", "delta")]
    )
    ages = lines.groupBy(F.col("_last").alias("m")).agg(F.count("*").alias("ended"))
    # From here on there is a row per month of a line's life: n_months in all.
    grid = daily.sparkSession.range(1, n_months + 1, 1, 1).select(F.col("id").cast("int").alias("m"))
    so_far = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    onwards = Window.orderBy("m").rowsBetween(0, Window.unboundedFollowing)
    means = grid.join(months, "m", "left").join(ages, "m", "left").select(
        "m", F.sum("ended").over(onwards).alias("lines"), F.coalesce("money_in", none).alias("_in"), F.coalesce("money_out", none).alias("_out"),
        F.coalesce(F.sum("delta").over(so_far), none).alias("_owed"),
    ).where("lines > 0").select("m", "lines", *[(F.col(f"_{a}") / F.col("lines")).alias(b) for a, b in (("in", "received"), ("out", "paid_out"), ("owed", "owed"))])
    growth = F.pow(F.lit(1.0 + rate), F.col("m") / 12)
    npv = F.sum((F.col("received") - F.col("paid_out")) / growth).over(so_far)
    return means.withColumn("npv", npv).withColumn("npv_if_repaid", F.col("npv") + F.col("owed") / growth)
