"""Installment schedules: first default, maturity and the default path of each loan.

Defaults and maturity are chosen by installment id, not by due date: the first default is the lowest-id installment
whose ``lagged_current_default`` is true, and maturity is the due date of the highest-id installment.
Sequences over a loan's installments (transitions, default spells) order by due date, then id. A loan has one
installment per due date, some dozens in all, so a window per loan is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def installment_outcomes(schedule: DataFrame) -> DataFrame:
    """Per loan in the schedule: default_date, current_default (first lagged default), maturity_date, installments.

    One aggregate with partial aggregation: each map task sends one row per loan. Repeated rows change nothing.
    """
    flagged = F.when(
        F.col("lagged_current_default") == F.lit(True),
        F.struct(
            F.col("installment_id").alias("id"),
            F.col("installment_due_date").alias("due"),
            F.col("current_default").alias("cd"),
        ),
    )
    last = F.struct(F.col("installment_id").alias("id"), F.col("installment_due_date").alias("due"))
    return (
        schedule.groupBy("loan_id")
        .agg(F.min(flagged).alias("_d"), F.max(last).alias("_m"), F.count_distinct("installment_id").alias("n"))
        .select(
            "loan_id",
            F.col("_d.due").alias("default_date"),
            F.col("_d.cd").alias("current_default"),
            F.col("_m.due").alias("maturity_date"),
            F.col("n").alias("installments"),
        )
    )


def first_default(schedule: DataFrame) -> DataFrame:
    return installment_outcomes(schedule).select("loan_id", "default_date", "current_default")


def loan_maturity(schedule: DataFrame) -> DataFrame:
    return installment_outcomes(schedule).select("loan_id", "maturity_date", "installments")


def state(flag) -> F.Column:
    return F.when(flag == F.lit(True), "default").when(flag == F.lit(False), "current").otherwise("unknown")


def _in_order() -> WindowSpec:
    return Window.partitionBy("loan_id").orderBy("installment_due_date", "installment_id")


def roll_rate_matrix(schedule: DataFrame) -> DataFrame:
    """Transitions between current, default and unknown from each installment to the loan's next one."""
    own, in_order = state(F.col("current_default")), _in_order()
    moves = (
        schedule.select(own.alias("from_state"), F.lead(own).over(in_order).alias("to_state"))
        .where(F.col("to_state").isNotNull())
        .groupBy("from_state", "to_state")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )
    # At most 3 x 3 rows: the share is computed over a fixed-size frame.
    leaving = moves.groupBy("from_state").agg(F.sum("transitions").alias("_out"))
    return (
        moves.join(F.broadcast(leaving), "from_state")
        .select("from_state", "to_state", "transitions", (F.col("transitions") / F.col("_out")).alias("share"))
    )


def installment_default_spells(schedule: DataFrame) -> DataFrame:
    """Maximal runs of consecutive defaulted installments per loan (gaps and islands), all in one shuffle."""
    in_default, in_order = F.coalesce(F.col("current_default"), F.lit(False)), _in_order()
    # Within a run the number of installments so far that are not in default is constant.
    island = F.count_if(~in_default).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    place = F.struct(F.row_number().over(in_order).alias("seq"), F.col("installment_due_date").alias("day"))
    spells = (
        schedule.select("loan_id", in_default.alias("_in"), island.alias("_island"), place.alias("_at"))
        .where("_in")
        .groupBy("loan_id", "_island")
        .agg(F.min("_at").alias("_s"), F.max("_at").alias("_e"), F.count(F.lit(1)).cast("int").alias("installments"))
    )
    return spells.select(
        "loan_id",
        F.row_number().over(Window.partitionBy("loan_id").orderBy("_island")).alias("spell_number"),
        F.col("_s.day").alias("spell_start"),
        F.col("_e.day").alias("spell_end"),
        "installments",
    )


def default_cures(schedule: DataFrame) -> DataFrame:
    """Installments flagged as in default before (lagged) and no longer in default now."""
    return (
        schedule.where((F.col("lagged_current_default") == F.lit(True)) & (F.col("current_default") == F.lit(False)))
        .select("installment_id", "loan_id", "installment_due_date")
        .dropDuplicates(["installment_id"])
    )
