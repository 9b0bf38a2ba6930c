"""What moved on each credit line in a period, by purpose: sums over the ledger rows of product-6 loans.

Rows are summed per loan and period before they meet the loans table, so a busy loan is one row per period in all that
follows. Windows over the periods of a loan are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawline.functions.columns import month_start, next_month_start
from drawline.operators.ledger import ledger_lines, product_loans
from drawline.sources.tables import TOTAL, LendingTables

REPAYMENTS = ("payment", "reversal")  # activity types; a reversed payment counts as not repaid


def _amount() -> Column:
    return F.coalesce(F.col("amount"), F.lit(0)).cast(TOTAL)


def _if(condition: Column, value: Column) -> Column:
    return F.when(condition, value).otherwise(F.lit(0)).cast(TOTAL)


def delta() -> Column:
    """What the row adds to principal."""
    return F.col("delta")


def delta_of(*activity_types: str) -> Column:
    """What the row adds to principal, if it belongs to an activity of one of these types."""
    return _if(F.col("activity_type").isin(*activity_types), F.col("delta"))


def charged(account: str) -> Column:
    """What the row credits to an account, less what it debits."""
    credit, debit = (_if(F.col(side) == account, _amount()) for side in ("credit_account_cd", "debit_account_cd"))
    return credit - debit


def money_in() -> Column:
    """The amount, if only the debit account is cash."""
    return _if((F.col("debit_account_cd") == "cash") & (F.col("credit_account_cd") != "cash"), _amount())


def money_out() -> Column:
    """The amount, if only the credit account is cash."""
    return _if((F.col("credit_account_cd") == "cash") & (F.col("debit_account_cd") != "cash"), _amount())


def is_cash_flow() -> Column:
    return (F.col("debit_account_cd") == "cash") != (F.col("credit_account_cd") == "cash")


def loan_movements(t: LendingTables, before: str, period: Column | None = None, **sums: Column) -> DataFrame:
    """Per loan and ``period`` (column ``period``; by default the posting day), sums over rows posted before a day."""
    period = F.col("accounting_date") if period is None else period
    rows = ledger_lines(t).where(F.col("accounting_date") < F.lit(before).cast("date"))
    moved = rows.groupBy(F.col("source_id").alias("loan_id"), period.alias("period")).agg(
        *[F.sum(value).cast(TOTAL).alias(name) for name, value in sums.items()]
    )
    return moved.join(product_loans(t).select("loan_id"), "loan_id")


def by_month(t: LendingTables, as_of: str, **sums: Column) -> DataFrame:
    """Per loan and calendar month that ended by ``as_of``, the sums over the month's ledger rows.

    A loan has a row for each month from its first with ledger rows, with 0.00 where nothing was posted. Besides the sums
    there are ``opening`` and ``closing``, the principal before the month and after it.
    """
    first_open = F.trunc(F.lit(as_of).cast("date"), "month")
    month = month_start(F.col("accounting_date"))
    moved = loan_movements(t, as_of, month, _delta=delta(), **sums).where(F.col("period") < first_open)
    in_order = Window.partitionBy("loan_id").orderBy("period")
    closing = F.sum("_delta").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast(TOTAL)
    until = F.add_months(F.coalesce(F.lead("period").over(in_order), first_open), -1)
    known = moved.select("*", closing.alias("closing"), until.alias("_until"))
    each = known.select("*", F.explode(F.sequence("period", "_until", F.expr("interval 1 month"))).alias("month"))
    own = F.col("month") == F.col("period")
    return each.select(
        "loan_id",
        "month",
        F.when(own, F.col("closing") - F.col("_delta")).otherwise(F.col("closing")).cast(TOTAL).alias("opening"),
        *[_if(own, F.col(name)).alias(name) for name in sums],
        "closing",
    )


def days_in_month(month: Column) -> Column:
    return F.datediff(F.add_months(month, 1), month)


def average_daily_principal_by_month(t: LendingTables, as_of: str) -> DataFrame:
    """Per loan and month, the mean of each day's closing principal, and interest as a yearly share of it.

    A movement counts for the days from its own to the month's end, so no row per day is needed.
    """
    left = F.datediff(next_month_start(F.col("accounting_date")), F.col("accounting_date"))
    months = by_month(t, as_of, weighted=F.col("delta") * left, interest_income=charged("interest_revenue"))
    days = days_in_month(F.col("month"))
    average = (F.col("opening") * days + F.col("weighted")).cast("double") / days
    rows = months.select("loan_id", "month", average.alias("average_principal"), "interest_income")
    share = F.col("interest_income").cast("double") / F.col("average_principal") * 365 / days
    return rows.withColumn("annual_yield", F.when(F.col("average_principal") > 0, share))


def loan_statements_by_month(t: LendingTables, as_of: str) -> DataFrame:
    """The monthly statement of each credit line.

    Opening principal plus what was drawn, less what was repaid (reversals included), plus other changes gives the closing
    principal.
    """
    months = by_month(
        t, as_of, drawn=delta_of("draw"), repaid=-delta_of(*REPAYMENTS),
        interest_charged=charged("interest_revenue"), fees_charged=charged("fee_revenue"),
    )
    # The earliest due date of each month with one; a statement takes the first in any later month.
    due = t.installments.groupBy("loan_id", month_start(F.col("installment_due_date")).alias("month")).agg(
        F.min("installment_due_date").alias("_due")
    )
    later = Window.partitionBy("loan_id").orderBy("month").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    stated = months.withColumn("_stated", F.lit(True)).unionByName(
        due.withColumn("month", F.add_months("month", -1)), allowMissingColumns=True
    )
    stated = stated.withColumn("next_due_date", F.min("_due").over(later)).where("_stated")
    other = F.col("closing") - F.col("opening") - F.col("drawn") + F.col("repaid")
    return stated.join(t.terms.select("loan_id", "original_credit_limit"), "loan_id", "left").select(
        "loan_id",
        "month",
        F.col("opening").alias("opening_principal"),
        "drawn",
        "repaid",
        other.cast(TOTAL).alias("other_changes"),
        F.col("closing").alias("closing_principal"),
        "interest_charged",
        "fees_charged",
        (F.col("original_credit_limit") - F.col("closing")).cast(TOTAL).alias("available_credit"),
        "next_due_date",
    )
