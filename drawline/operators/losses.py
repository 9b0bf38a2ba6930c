"""Defaults and what they cost: delinquency by age, the loss on defaulted lines, and the provision for those to come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawline.functions.columns import zero_if_null_total
from drawline.operators.reports import GRID_END, GRID_START, accumulate_on_grid, grid_bucket
from drawline.sources.tables import TOTAL

COLLECTING = 365  # days in which repayments after a default count as recovered
AGES = {30: "1-30", 60: "31-60", 90: "61-90"}  # last day past due -> bucket


def default_runs(schedule: DataFrame) -> DataFrame:
    """Per installment (once each): ``since``, the due date of the first of its unbroken run of defaulted ones, or NULL."""
    in_order = Window.partitionBy("loan_id").orderBy("installment_due_date", "installment_id")
    fails = F.coalesce(F.col("current_default"), F.lit(False))
    begins = fails & ~F.coalesce(F.lag(fails).over(in_order), F.lit(False))
    first = schedule.select("*", F.when(begins, F.col("installment_due_date")).alias("_first"))
    return first.withColumn("since", F.when(fails, F.last("_first", True).over(in_order))).drop("_first")


def age_bucket(day: Column, since: Column) -> Column:
    """How long a line has been past due on a day."""
    late, bucket = F.datediff(day, since), F.when(since.isNull(), "current")
    for last, name in AGES.items():
        bucket = bucket.when(late <= last, name)
    return bucket.otherwise(f"over {max(AGES)}")


def delinquency_aging_by_month(
    daily: DataFrame, schedule: DataFrame, start: str = GRID_START, end: str = GRID_END
) -> DataFrame:
    """Loans with principal and their principal at each month start, by how long they have been past due.

    Per loan there is a row for each month start at which its principal, its last installment or its age may change. From
    one to the next nothing does, so each is added to the totals where it begins and taken out where it ends.
    """
    moved = daily.where("accounting_date is not null").select("loan_id", grid_bucket(F.col("accounting_date"), start, end).alias("month_start"), "delta")
    runs = default_runs(schedule)
    due = runs.select(
        "loan_id", grid_bucket(F.col("installment_due_date"), start, end).alias("month_start"),
        F.struct("installment_due_date", "installment_id", "since").alias("status"),
    )
    # A line also grows older without any new row.
    older = F.explode(F.array(*[F.date_add("since", last) for last in AGES])).alias("day")
    aged = runs.where(F.col("since") == F.col("installment_due_date")).select("loan_id", older).select(
        "loan_id", grid_bucket(F.col("day"), start, end).alias("month_start")
    )
    changes = moved.unionByName(due, allowMissingColumns=True).unionByName(aged, allowMissingColumns=True)
    changes = changes.where(F.col("month_start") <= F.lit(end).cast("date")).groupBy("loan_id", "month_start").agg(
        F.sum("delta").alias("delta"), F.max("status").alias("status")
    )
    in_order = Window.partitionBy("loan_id").orderBy("month_start")
    states = changes.select(
        "month_start",
        F.lead("month_start").over(in_order).alias("_until"),
        F.sum("delta").over(in_order).cast(TOTAL).alias("principal"),
        F.last("status", True).over(in_order)["since"].alias("since"),
    ).where("principal > 0")
    states = states.withColumn("bucket", age_bucket(F.col("month_start"), F.col("since")))
    enters = F.struct("month_start", F.lit(1).alias("loans"), "principal")
    leaves = F.struct(F.col("_until").alias("month_start"), F.lit(-1).alias("loans"), (-F.col("principal")).cast(TOTAL).alias("principal"))
    events = states.select("bucket", F.inline(F.array(enters, leaves))).where("month_start is not null")
    totals = accumulate_on_grid(events, ["loans", "principal"], start, end, keys=["bucket"]).where("loans > 0")
    # At most five rows per month.
    share = F.col("principal").cast("double") / F.sum("principal").over(Window.partitionBy("month_start")).cast("double")
    return totals.select(
        "month_start", "bucket", F.col("loans").cast("long").alias("loans"), F.col("principal").cast(TOTAL).alias("principal"), share.alias("share")
    )


def loss_given_default(daily: DataFrame, defaults: DataFrame, as_of: str) -> DataFrame:
    """Per line that defaulted a year or more before ``as_of``: what it owed then, and how much of that was lost.

    ``daily`` has per loan and day (``period``) the principal moved (``delta``) and repaid (``repaid``), ``defaults`` the
    ``default_date`` of each loan. Repayments beyond what was owed at default belong to later draws.
    """
    over = F.date_add("default_date", COLLECTING)
    closed = defaults.where(over <= F.lit(as_of).cast("date")).select("loan_id", "default_date")
    before, collected = F.col("period") < F.col("default_date"), (F.col("period") >= F.col("default_date")) & (F.col("period") < over)
    loans = daily.join(closed, "loan_id").groupBy("loan_id", "default_date").agg(
        zero_if_null_total(F.sum(F.when(before, F.col("delta")))).alias("exposure"),
        zero_if_null_total(F.sum(F.when(collected, F.col("repaid")))).alias("_repaid"),
    )
    recovered = F.greatest(F.least("_repaid", "exposure"), F.lit(0).cast(TOTAL))
    return (
        loans.where("exposure > 0")
        .select("loan_id", "default_date", "exposure", recovered.alias("recovered"))
        .withColumn("loss", (F.col("exposure") - F.col("recovered")).cast(TOTAL))
        .withColumn("loss_rate", F.col("loss").cast("double") / F.col("exposure").cast("double"))
    )


def expected_credit_loss(exposures: DataFrame, snapshot: DataFrame, scores: DataFrame, losses: DataFrame) -> DataFrame:
    """The loss to default expected within a year on each line that owes principal.

    ``exposures`` has the ``principal`` per loan, ``snapshot`` says which loans are ``in_default``, ``scores`` has the
    ``default_probability`` of those that could be scored; others get the mean. ``losses`` gives the share lost.
    """
    mean = scores.agg(F.avg("default_probability").alias("_mean"))
    lost = losses.agg(F.try_divide(F.sum("loss").cast("double"), F.sum("exposure").cast("double")).alias("loss_rate"))
    known = (
        exposures.where("principal > 0")
        .join(snapshot.select("loan_id", "in_default"), "loan_id", "left")
        .join(scores.select("loan_id", "default_probability", F.lit(True).alias("_scored")), "loan_id", "left")
        .join(F.broadcast(mean.join(lost)))  # one row
    )
    basis = F.when(F.col("in_default"), "in default").when(F.col("_scored"), "scored").otherwise("average")
    chance = F.when(F.col("in_default"), 1.0).when(F.col("_scored"), F.col("default_probability")).otherwise(F.col("_mean"))
    return known.select(
        "loan_id", F.col("principal").alias("exposure"), basis.alias("basis"), chance.alias("probability"), "loss_rate",
        (F.col("principal").cast("double") * chance * F.col("loss_rate")).alias("expected_loss"),
    )
