"""The survival table and the default studies built on it.

The survival table has one row per loan with terms and at least one product-6 financial ledger row: first default,
maturity, repayment frequency, the six first funding dates and the principal outstanding at each of 30 monthly
anniversaries of the first draw (NULL where the anniversary is not yet observed).

Month m's cutoff is always the first funding date plus m calendar months, clamped to the month's end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawline.functions.columns import month_offset, month_start, normalized_frequency, observed_as_of
from drawline.operators.balances import N_MONTHS, principal_by_month
from drawline.operators.draws import N_DRAWS
from drawline.session import cut_lineage

# The per-day and per-month frames below have one row per distinct day count or month: their size is bounded by
# the calendar span of the data, not by the number of loans, so an ordered window over the whole frame is safe.


def survival_columns(n_draws: int = N_DRAWS, n_months: int = N_MONTHS) -> list[str]:
    return (
        ["loan_id", "default_date", "maturity_date", "current_default", "repayment_frequency"]
        + [f"funding{k}" for k in range(1, n_draws + 1)]
        + [f"principal_after_{m}" for m in range(1, n_months + 1)]
    )


def survival_table(
    wide: DataFrame, daily: DataFrame, outcomes: DataFrame, as_of: str | None, n_months: int = N_MONTHS,
    n_draws: int = N_DRAWS,
) -> DataFrame:
    """Per loan with terms and ledger rows: outcomes, frequency, funding dates and monthly principal.

    Draws and monthly principal are written in between: all these joins are on the loan, so Spark would run them, and
    every sort that they need, within the same tasks, and the memory of these would add up.
    """
    spark = wide.sparkSession
    attrs = wide.select("loan_id", "repayment_frequency", *[f"funding{k}" for k in range(1, n_draws + 1)])
    attrs = cut_lineage(attrs, spark, "first-draws")
    monthly = cut_lineage(principal_by_month(daily, attrs, as_of, n_months), spark, "monthly-principal")
    return (
        monthly.join(attrs, "loan_id", "inner")
        .join(outcomes.select("loan_id", "default_date", "maturity_date", "current_default"), "loan_id", "left")
        .select(*survival_columns(n_draws, n_months))
    )


def month_numbers(n_months: int = N_MONTHS) -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(n_months))).alias("m")


def monthly_anniversaries(first_draws: DataFrame, as_of: str | None, n_months: int = N_MONTHS) -> DataFrame:
    """Per loan whose first funded draw is dated: the n_months cutoffs and whether each is observed."""
    return (
        first_draws.where(F.col("funding_date").isNotNull())
        .select("loan_id", "funding_date", month_numbers(n_months))
        .select(
            "loan_id",
            F.col("m").cast("int").alias("m"),
            month_offset(F.col("funding_date"), F.col("m")).alias("cutoff"),
        )
        .withColumn("observed", observed_as_of(F.col("cutoff"), as_of))
    )


def survival_table_long(survival: DataFrame, as_of: str | None, n_months: int = N_MONTHS) -> DataFrame:
    """The monthly principal series of the survival table, one row per loan and month."""
    series = F.array(*[F.col(f"principal_after_{m}") for m in range(1, n_months + 1)])
    return (
        survival.select("loan_id", "funding1", series.alias("_p"), month_numbers(n_months))
        .select(
            "loan_id",
            F.col("m").cast("int").alias("m"),
            month_offset(F.col("funding1"), F.col("m")).alias("cutoff"),
            F.element_at("_p", F.col("m")).alias("principal"),
        )
        .withColumn("observed", F.coalesce(observed_as_of(F.col("cutoff"), as_of), F.lit(False)))
        .select("loan_id", "m", "cutoff", "observed", "principal")
    )


def _as_of(as_of: str | None) -> Column:
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def kaplan_meier_default(survival: DataFrame, as_of: str | None) -> DataFrame:
    """Kaplan-Meier curve of days from first funding to first default, censored at as_of."""
    event = F.col("default_date").isNotNull() & (F.col("default_date") < _as_of(as_of))
    times = (
        survival.where(F.col("funding1").isNotNull())
        .select(
            F.when(event, F.datediff("default_date", "funding1"))
            .otherwise(F.datediff(_as_of(as_of), F.col("funding1")))
            .alias("t"),
            event.alias("e"),
        )
        .where(F.col("t") >= 0)
    )
    per_t = times.groupBy("t").agg(F.count(F.lit(1)).alias("n"), F.count_if("e").alias("events"))
    # One row per distinct day count: bounded by the calendar span of the book (thousands of rows however many
    # loans), so the two running windows over the whole curve stay small.
    later = Window.orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    curve = per_t.withColumn("at_risk", F.sum("n").over(later)).where(F.col("events") > 0)
    upto = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    return curve.select(
        F.col("t").cast("int").alias("t_days"),
        F.col("at_risk").cast("long").alias("at_risk"),
        F.col("events").cast("long").alias("events"),
        F.product(1.0 - F.col("events") / F.col("at_risk")).over(upto).cast("double").alias("survival"),
    )


def vintage_default_rates(survival: DataFrame, as_of: str | None, n_months: int = N_MONTHS) -> DataFrame:
    """Cumulative default rate by first-funding month cohort and months on book."""
    rows = survival.where(F.col("funding1").isNotNull()).select(
        month_start(F.col("funding1")).alias("cohort_month"), "funding1", "default_date", month_numbers(n_months)
    )
    cut = month_offset(F.col("funding1"), F.col("m"))
    observed = observed_as_of(cut, as_of)
    defaulted = observed & F.coalesce(F.col("default_date") < cut, F.lit(False))
    return (
        rows.groupBy("cohort_month", F.col("m").cast("int").alias("m"))
        .agg(F.count_if(observed).alias("loans_observed"), F.count_if(defaulted).alias("defaulted"))
        .where(F.col("loans_observed") > 0)
        .withColumn("default_rate", F.col("defaulted") / F.col("loans_observed"))
    )


def default_hazard_by_month(survival: DataFrame, as_of: str | None, n_months: int = N_MONTHS) -> DataFrame:
    """Discrete monthly hazard: defaults in month m over loans still at risk at its start."""
    rows = survival.where(F.col("funding1").isNotNull()).select("funding1", "default_date", month_numbers(n_months))
    cut = month_offset(F.col("funding1"), F.col("m"))
    prev = month_offset(F.col("funding1"), F.col("m") - 1)
    at_risk = observed_as_of(cut, as_of) & ~F.coalesce(F.col("default_date") < prev, F.lit(False))
    defaults = at_risk & (F.col("default_date") >= prev) & (F.col("default_date") < cut)
    return (
        rows.groupBy(F.col("m").cast("int").alias("m"))
        .agg(F.count_if(at_risk).alias("at_risk"), F.count_if(F.coalesce(defaults, F.lit(False))).alias("defaults"))
        .where(F.col("at_risk") > 0)
        .withColumn("hazard", F.col("defaults") / F.col("at_risk"))
    )


def whole_months_between(start: Column, end: Column) -> Column:
    """Largest m >= 0 with start + m months (clamped) <= end, for end >= start."""
    guess = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return F.when(month_offset(start, guess) > end, guess - 1).otherwise(guess)


def months_on_book_at_default(survival: DataFrame) -> DataFrame:
    rows = survival.where(F.col("funding1").isNotNull() & (F.col("default_date") >= F.col("funding1")))
    return (
        rows.groupBy(whole_months_between(F.col("funding1"), F.col("default_date")).cast("int").alias("months_on_book"))
        .agg(F.count(F.lit(1)).alias("loans"))
    )


def default_rate_by_frequency(survival: DataFrame) -> DataFrame:
    return (
        survival.groupBy(normalized_frequency(F.col("repayment_frequency")).alias("frequency"))
        .agg(F.count(F.lit(1)).alias("loans"), F.count("default_date").alias("defaulted"))
        .withColumn("default_rate", F.col("defaulted") / F.col("loans"))
    )
