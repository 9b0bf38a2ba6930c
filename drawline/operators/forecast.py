"""How many draws credit lines will make next month, and the cash these need: a Poisson regression."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawline.functions.columns import month_start
from drawline.operators.ledger import PRODUCT_ID
from drawline.session import cut_lineage
from drawline.sources.tables import TOTAL, LendingTables

COVARIATES = ["recent_ln", "age_ln", "open_share"]
RECENT = 3  # months


def draw_records(t: LendingTables, daily: DataFrame, as_of: str) -> DataFrame:
    """A row per credit line and month start up to ``as_of`` with an earlier draw: covariates, and draws in the month.

    ``daily`` has the principal moved per loan and day. Also returned are the number and sum of the known amounts of all
    draws before the month. Draws and movements are summed per loan and month first; a loan's months are bounded by the
    calendar.
    """
    day = F.lit(as_of).cast("date")
    lines = t.terms.where("original_credit_limit > 0").join(t.loans.where(F.col("product_id") == PRODUCT_ID), "loan_id")
    drawn = t.draw_requests.where(~F.col("pending") & (F.col("funding_date") < day))
    drawn = drawn.groupBy("loan_id", month_start(F.col("funding_date")).alias("month")).agg(
        F.count("*").alias("draws"), F.min("funding_date").alias("first"), F.count("amount").alias("known"), F.sum("amount").cast(TOTAL).alias("amount")
    )
    moved = daily.where(F.col("accounting_date") < day).groupBy("loan_id", month_start(F.col("accounting_date")).alias("month")).agg(
        F.sum("delta").cast(TOTAL).alias("delta")
    )
    sums = ["draws", "known", "amount", "delta"]
    months = drawn.unionByName(moved, allowMissingColumns=True).groupBy("loan_id", "month").agg(
        F.min("first").alias("first"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums]
    )
    # Months in which nothing happened, and the one that is forecast, follow the last one before them.
    in_order = Window.partitionBy("loan_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), day)
    each = months.withColumn("_until", until).select("*", F.explode(F.sequence("month", "_until", F.expr("interval 1 month"))).alias("_each"))
    own = F.col("_each") == F.col("month")
    each = each.select("loan_id", F.col("_each").alias("month"), F.when(own, F.col("first")).alias("first"), *[F.when(own, F.col(c)).otherwise(0).alias(c) for c in sums])
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    records = each.select(
        "loan_id",
        "month",
        "draws",
        F.min("first").over(before).alias("first"),
        F.coalesce(F.sum("draws").over(in_order.rowsBetween(-RECENT, -1)), F.lit(0)).alias("recent"),
        *[F.sum(c).over(before).alias(c) for c in ("known", "amount", "delta")],
    )
    free = 1 - F.col("delta").cast("double") / F.col("original_credit_limit").cast("double")
    return records.where("first is not null").join(lines.select("loan_id", "original_credit_limit"), "loan_id").select(
        "loan_id",
        "month",
        F.log1p(F.col("recent").cast("double")).alias("recent_ln"),
        F.log(F.datediff("month", "first").cast("double")).alias("age_ln"),
        F.least(F.greatest(free, F.lit(0.0)), F.lit(1.0)).alias("open_share"),
        F.col("draws").cast("double").alias("draws"),
        "known",
        "amount",
    )


def draw_funding_forecast(t: LendingTables, daily: DataFrame, as_of: str) -> DataFrame:
    """Per line with a draw before ``as_of``, the first day of a month: draws expected in that month, and their cash.

    The model is fitted to all earlier months of all lines, without a penalty. Without any such month, the expected draws
    are NULL.
    """
    day = F.lit(as_of).cast("date")
    records = cut_lineage(VectorAssembler(inputCols=COVARIATES, outputCol="features").transform(draw_records(t, daily, as_of)), t.spark, "draw-records")
    now, past = records.where(F.col("month") == day), records.where(F.col("month") < day)
    if past.isEmpty():
        expected = F.lit(None).cast("double")
    else:
        model = GeneralizedLinearRegression(family="poisson", link="log", labelCol="draws", maxIter=100, tol=1e-10).fit(past)
        expected = F.exp(sum((F.lit(float(c)) * F.col(x) for c, x in zip(model.coefficients, COVARIATES)), F.lit(model.intercept)))
    mean = F.try_divide(F.col("amount").cast("double"), F.col("known").cast("double"))
    return now.select("loan_id", expected.alias("expected_draws"), mean.alias("mean_amount"), (expected * mean).alias("expected_cash"))
