"""Which draws each payment repays, first in, first out.

Per loan, put all draws end to end on a line of cents, and all payments on a second one: the n-th cent repaid settles
the n-th cent drawn. Both lines are cut wherever a draw or a payment ends, so a piece between two cuts belongs to one
draw and one payment. Which ones follows from how many draws and payments end before the piece. So draws and payments
meet by their numbers, each pair that shares cents once, and no payment is compared with draws that it doesn't touch.

Running totals and joins are on (loan, place or number), so that a busy loan is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawline.operators.chains import cancellation_chains
from drawline.operators.ledger import ledger_lines, product_loans
from drawline.operators.sequence import running_totals
from drawline.sources.tables import TOTAL, LendingTables


def principal_movements(t: LendingTables) -> DataFrame:
    """Draws and payments in effect, one row each: the cents that it added to principal, or took off if negative."""
    moved = (
        ledger_lines(t)
        .where(F.col("activity_type").isin("draw", "payment"))
        .groupBy("activity_id", F.col("source_id").alias("loan_id"), "accounting_date", "activity_type")
        .agg((F.sum("delta") * 100).cast("long").alias("cents"))
    )
    cancelled = cancellation_chains(t.activities).where("not in_effect").select("activity_id")
    return (
        moved.where(F.when(F.col("activity_type") == "draw", F.col("cents") > 0).otherwise(F.col("cents") < 0))
        .join(product_loans(t).select("loan_id"), "loan_id")
        .join(cancelled, "activity_id", "left_anti")
        .select("loan_id", "activity_id", "accounting_date", "cents")
    )


def settle_in_order(movements: DataFrame) -> DataFrame:
    """Match payments with draws for ``movements`` (loan_id, activity_id, accounting_date, cents).

    Positive cents are draws, negative ones payments; both count in order of date (undated last), then id. Returns
    (loan_id, payment_activity_id, draw_activity_id, settled), with a NULL draw for what is repaid beyond all draws.
    """
    drawn, paid = F.greatest("cents", F.lit(0).cast("long")), F.greatest(-F.col("cents"), F.lit(0).cast("long"))
    lines = running_totals(
        movements.select(
            "loan_id", "activity_id", "cents", F.col("accounting_date").isNull().alias("_undated"), "accounting_date",
            drawn.alias("drawn"), paid.alias("paid"), (drawn > 0).cast("long").alias("draws"), (paid > 0).cast("long").alias("payments"),
        ),
        "loan_id", ["_undated", "accounting_date", "activity_id"], ["drawn", "paid", "draws", "payments"],
    )
    is_draw = F.col("cents") > 0
    # Each ends at a cent of its line, and begins where the one before ended.
    placed = lines.select(
        "loan_id", "activity_id", is_draw.alias("is_draw"), F.when(is_draw, F.col("draws")).otherwise(F.col("payments")).alias("number"),
        F.when(is_draw, F.col("drawn")).otherwise(F.col("paid")).alias("end"), F.abs("cents").alias("size"),
    )
    cuts = placed.groupBy("loan_id", "end").agg(
        F.count_if("is_draw").alias("draws"), F.count_if(~F.col("is_draw")).alias("payments"), F.bool_or("is_draw").alias("_d"),
        F.bool_or(~F.col("is_draw")).alias("_p"),
    )
    pieces = running_totals(cuts, "loan_id", ["end"], ["draws", "payments"]).select(
        "loan_id", "end",
        # One more than end before the piece does.
        (F.col("draws") - F.col("_d").cast("int") + 1).alias("draw"), (F.col("payments") - F.col("_p").cast("int") + 1).alias("payment"),
    )
    begin = F.col("end") - F.col("size")
    payments = placed.where(~F.col("is_draw")).select(
        "loan_id", F.col("number").alias("payment"), F.col("activity_id").alias("payment_activity_id"), begin.alias("_paid_from")
    )
    draws = placed.where("is_draw").select(
        "loan_id", F.col("number").alias("draw"), F.col("activity_id").alias("draw_activity_id"), begin.alias("_drawn_from")
    )
    # What lies beyond the last draw counts as one more, without an id.
    beyond = placed.groupBy("loan_id").agg(
        (F.count_if("is_draw") + 1).alias("draw"), F.lit(None).cast("long").alias("draw_activity_id"),
        F.coalesce(F.max(F.when(F.col("is_draw"), F.col("end"))), F.lit(0)).alias("_drawn_from"),
    )
    settled = F.col("end") - F.greatest("_paid_from", "_drawn_from")
    return (
        pieces.join(payments, ["loan_id", "payment"])
        .join(draws.unionByName(beyond), ["loan_id", "draw"])
        .select("loan_id", "payment_activity_id", "draw_activity_id", (settled.cast(TOTAL) / 100).cast(TOTAL).alias("settled"))
    )


def payment_draw_allocation(t: LendingTables) -> DataFrame:
    """Each payment of a credit line broken down by the draws it repays, the oldest draw first."""
    return settle_in_order(principal_movements(t))
