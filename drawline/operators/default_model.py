"""How likely a credit line is to default: a Weibull regression of the time to first default.

The clock of a loan starts one month after its first funding, and the covariates are what is known by then: repayment
frequency, how many draws followed the first, and the principal outstanding. Loans without a default by the reporting
date are censored. The fit runs as distributed Spark ML; scoring is a column expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawline.functions.columns import month_offset, normalized_frequency
from drawline.operators.draws import N_DRAWS
from drawline.operators.sequence import running_totals

COVARIATES = ["weekly", "biweekly", "draws_first_month", "principal_1_ln"]
YEAR = 365


def default_histories(survival: DataFrame, as_of: str) -> DataFrame:
    """Loans at risk by ``as_of``: (loan_id, covariates, days, defaulted), from the columns of the survival table.

    Left out are loans whose clock has not started by then, and those that defaulted before it did. Nothing dated
    ``as_of`` or later takes part.
    """
    day, start = F.lit(as_of).cast("date"), month_offset(F.col("funding1"), 1)
    frequency = normalized_frequency(F.col("repayment_frequency"))
    early = [F.coalesce((F.col(f"funding{k}") < start).cast("int"), F.lit(0)) for k in range(2, N_DRAWS + 1)]
    defaulted = F.coalesce(F.col("default_date") < day, F.lit(False))
    return survival.where((start < day) & (F.col("default_date").isNull() | (F.col("default_date") > start))).select(
        "loan_id",
        F.coalesce(frequency == "weekly", F.lit(False)).cast("double").alias("weekly"),
        F.coalesce(frequency == "biweekly", F.lit(False)).cast("double").alias("biweekly"),
        sum(early).cast("double").alias("draws_first_month"),
        F.log1p(F.greatest(F.coalesce(F.col("principal_after_1").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("principal_1_ln"),
        F.datediff(F.when(defaulted, F.col("default_date")).otherwise(day), start).alias("days"),
        defaulted.alias("defaulted"),
    )


@dataclass
class DefaultModel:
    """ln(days to default) = intercept + sum of coefficient x covariate + scale x an extreme-value error."""

    coefficients: dict[str, float]
    intercept: float
    scale: float

    def factors(self) -> list[tuple[str, float]]:
        """Each term and exp(its estimate); above 1, a covariate delays default."""
        terms = self.coefficients | {"intercept": self.intercept, "log_scale": math.log(self.scale)}
        return [(name, math.exp(value)) for name, value in terms.items()]

    def default_probability(self, days: Column, within: int = YEAR) -> Column:
        """The chance to default in the next ``within`` days for a loan that had no default for ``days``."""
        center = sum((F.lit(c) * F.col(name) for name, c in self.coefficients.items()), F.lit(self.intercept))

        def hazard(t: Column) -> Column:
            return F.pow(t / F.exp(center), F.lit(1 / self.scale))

        return -F.expm1(hazard(days) - hazard(days + within))


def fit_default_model(histories: DataFrame) -> DefaultModel | None:
    """The maximum-likelihood model; None without any default, as no finite one fits then."""
    if histories.where("defaulted").isEmpty():
        return None
    data = histories.select(*COVARIATES, F.col("days").cast("double").alias("label"), F.col("defaulted").cast("double").alias("censor"))
    features = VectorAssembler(inputCols=COVARIATES, outputCol="features").transform(data)
    fitted = AFTSurvivalRegression(maxIter=1000, tol=1e-9).fit(features)
    return DefaultModel(dict(zip(COVARIATES, map(float, fitted.coefficients))), float(fitted.intercept), float(fitted.scale))


def survival_regression_fit(survival: DataFrame, as_of: str) -> DataFrame:
    """One row (term, factor) per term of the default model; no rows without any default."""
    model = fit_default_model(default_histories(survival, as_of))
    return survival.sparkSession.createDataFrame(model.factors() if model else [], "term string, factor double")


def default_probability_next_year(survival: DataFrame, as_of: str) -> DataFrame:
    """Every loan at risk that has not defaulted, with its chance to default within the next year.

    The chance is NULL if no loan has ever defaulted.
    """
    histories = default_histories(survival, as_of)
    model = fit_default_model(histories)
    chance = model.default_probability(F.col("days")) if model else F.lit(None)
    return histories.where("not defaulted").select(
        "loan_id", F.col("days").cast("int").alias("days_survived"), chance.cast("double").alias("default_probability")
    )


def concordance(scored: DataFrame, score: str, event: str) -> DataFrame:
    """One row (concordance): how often a row with the event scores above one without; equal scores count half.

    Counts per score are added up over all lower ones, so no pairs are formed. NULL without pairs.
    """
    is_event = F.col(event)
    counts = scored.groupBy(F.lit(0).alias("all"), F.col(score).alias("score")).agg(
        F.count_if(is_event).alias("events"), F.count_if(~is_event).alias("others")
    )
    ranked = running_totals(counts.withColumn("below", F.col("others")), "all", ["score"], ["below"])
    above = F.col("events") * (F.col("below") - F.col("others") / 2)
    pairs = F.sum("events").cast("double") * F.sum("others")
    return ranked.agg(F.try_divide(F.sum(above), pairs).alias("concordance"))


def default_model_backtest(survival: DataFrame, dates: list[str]) -> DataFrame:
    """For each date, the defaults that the model expected in the following year, and those that came.

    ``survival`` is read several times for each date, so it should be a written table.
    """
    results = []
    for date in dates:
        day = F.lit(date).cast("date")
        came = F.coalesce(F.col("default_date") < F.date_add(day, YEAR), F.lit(False))
        scored = default_probability_next_year(survival, date).join(survival.select("loan_id", came.alias("came")), "loan_id")
        totals = scored.agg(
            F.count("*").alias("loans"), F.sum("default_probability").alias("expected_defaults"), F.count_if("came").alias("actual_defaults")
        )
        results.append(totals.join(concordance(scored, "default_probability", "came")).select(day.alias("as_of"), "*"))
    whole = results[0]
    for more in results[1:]:
        whole = whole.unionByName(more)
    return whole
