"""The lending report: the shared frames behind the draw, utilization and survival results.

``LendingReport`` builds each intermediate once and hands the same DataFrame to every result that needs it:

* ``wide``: every loan with terms and its first six funded draws (ids, dates, amounts, gaps);
* ``enriched``: the enriched financial ledger of product-6 loans;
* ``daily``: per loan and posting day, the net principal movement;
* ``outcomes``: per loan, first default and maturity from the installment schedule.

With a ``stage_folder`` the draw sequence, the account classes, the enriched ledger and the daily movement are written
there once as staged tables, and the results read them. With ``earlier``, the folder of an earlier run, the tables that
it staged are read instead of being built again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawline.operators import balances, draws, installments, ledger, survival
from drawline.sources.staging import stage_table, staged_table
from drawline.sources.tables import TOTAL, LendingTables

# The reporting date of the jobs. Results are repeatable for a fixed date; pass as_of=None for today.
REPORT_DATE = "2025-01-01"


def utilization_ratios(at_draw: DataFrame, amounts: DataFrame, n_draws: int, on_zero: str = "null") -> DataFrame:
    """Each of the first draws' amount over the headroom (limit minus principal) just before it.

    Loans are those of ``at_draw`` (terms and ledger rows). ``on_zero="null"`` gives NULL for zero headroom;
    ``"error"`` fails the job, as a plain division would.
    """
    joined = at_draw.join(amounts, "loan_id", "inner")
    cols = []
    for k in range(1, n_draws + 1):
        amount = F.col(f"draw{k}_amount").cast("double")
        headroom = (F.col("credit_limit") - F.col(f"total_principal_ar_until_draw{k}")).cast("double")
        if on_zero == "null":
            ratio = F.try_divide(amount, headroom)
        else:
            ratio = F.when(headroom == 0, F.raise_error(F.lit("zero headroom before a draw"))).otherwise(
                amount / headroom
            )
        cols.append(ratio.cast("double").alias(f"draw{k}_perc_of_cl_left"))
    return joined.select("loan_id", *cols)


class LendingReport:
    def __init__(
        self,
        tables: LendingTables,
        as_of: str | None = REPORT_DATE,
        n_draws: int = draws.N_DRAWS,
        n_months: int = balances.N_MONTHS,
        product_id: int = ledger.PRODUCT_ID,
        ledger_name: str = ledger.LEDGER,
        stage_folder: str | None = None,
        earlier: str | None = None,
    ):
        self.t = tables
        self.as_of = as_of
        self.n_draws = n_draws
        self.n_months = n_months
        self.product_id = product_id
        self.ledger_name = ledger_name
        self.stage_folder = stage_folder
        self.earlier = earlier

    def _staged(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table that the earlier run staged, or else the built one, staged if this run stages tables."""
        found = staged_table(self.t.spark, name, self.earlier) if self.earlier else None
        if found is not None:
            return found
        return stage_table(build(), name, self.stage_folder) if self.stage_folder else build()

    @cached_property
    def wide(self) -> DataFrame:
        return self._staged("all_draws", lambda: draws.wide_draws(self.t, self.n_draws))

    @cached_property
    def account_classes(self) -> DataFrame:
        return self._staged("account_flags", lambda: ledger.account_classify(self.t.accounts))

    @cached_property
    def enriched(self) -> DataFrame:
        def build() -> DataFrame:
            return ledger.ledger_enrich(self.t.replace(accounts=self.account_classes), self.product_id, self.ledger_name)

        return self._staged("accounting_table", build)

    @cached_property
    def daily(self) -> DataFrame:
        if self.stage_folder or self.earlier:
            return self._staged("daily_principal", lambda: ledger.daily_from_enriched(self.enriched))
        return ledger.daily_principal_deltas(self.t, self.product_id, self.ledger_name)

    @cached_property
    def outcomes(self) -> DataFrame:
        return installments.installment_outcomes(self.t.installments)

    # Draw results -------------------------------------------------------------------------------------------------

    def draw_sequence(self) -> DataFrame:
        return draws.draw_sequence(self.wide, self.n_draws)

    def draw_amounts(self) -> DataFrame:
        return draws.draw_amounts(self.wide, self.n_draws)

    def draw_amounts_preview(self, n: int = 100) -> DataFrame:
        return draws.preview(self.draw_amounts(), "loan_id", n)

    # Balances at draws -----------------------------------------------------------------------------------------

    def principal_at_draw(self) -> DataFrame:
        """Principal before each of the first six draws, for loans with terms and ledger rows."""
        cutoffs = {f"total_principal_ar_until_draw{k}": F.col(f"funding{k}") for k in range(1, self.n_draws + 1)}
        return balances.principal_at_columns(
            self.daily, self.wide.select("loan_id", *[f"funding{k}" for k in range(1, self.n_draws + 1)]), cutoffs
        )

    def draw_utilization(self, on_zero: str = "null") -> DataFrame:
        return utilization_ratios(self.principal_at_draw(), self.draw_amounts(), self.n_draws, on_zero)

    def credit_limits(self) -> DataFrame:
        return draws.loans_with_terms(self.t).select("loan_id", "original_credit_limit")

    def headroom_at_draw(self) -> DataFrame:
        """One row per loan with terms and ledger rows and each existing funded draw K <= 6."""
        rows = draws.first_draws(self.t.draw_requests, self.n_draws).join(self.credit_limits(), "loan_id", "inner")
        at = balances.principal_before(self.daily, rows, cutoff="funding_date")
        return at.select(
            "loan_id",
            F.col("n").cast("int").alias("draw_number"),
            "draw_request_id",
            "principal_before",
            (F.col("original_credit_limit") - F.col("principal_before")).cast(TOTAL).alias("headroom"),
        )

    def all_draw_balances(self) -> DataFrame:
        """Every funded draw of loans with terms and ledger rows, with the principal just before it.

        Limits and balances are looked up once per loan and day of its draws, and meet the draws on both, so a loan
        with very many draws is spread over tasks.
        """
        numbered = draws.numbered_funded_draws(self.t.draw_requests)
        days = numbered.select("loan_id", "funding_date").distinct().join(self.credit_limits(), "loan_id", "inner")
        at = balances.principal_before(self.daily, days, cutoff="funding_date")
        at = at.withColumnsRenamed({"loan_id": "_loan", "funding_date": "_day"})
        same_day = numbered["funding_date"].eqNullSafe(at["_day"])
        return numbered.join(at, (numbered["loan_id"] == at["_loan"]) & same_day, "inner").drop("_loan", "_day")

    def utilization_all_draws(self) -> DataFrame:
        rows = self.all_draw_balances()
        headroom = (F.col("original_credit_limit") - F.col("principal_before")).cast("double")
        return rows.select(
            "draw_request_id",
            "loan_id",
            "draw_number",
            "principal_before",
            F.try_divide(F.col("amount").cast("double"), headroom).alias("utilization"),
        )

    def overlimit_draws(self) -> DataFrame:
        rows = self.all_draw_balances().where(
            F.col("funding_date").isNotNull() & F.col("amount").isNotNull() & F.col("original_credit_limit").isNotNull()
        )
        total = F.col("principal_before") + F.col("amount")
        return rows.where(total > F.col("original_credit_limit")).select(
            "draw_request_id",
            "loan_id",
            "principal_before",
            "amount",
            F.col("original_credit_limit").alias("credit_limit"),
            (total - F.col("original_credit_limit")).cast(TOTAL).alias("excess"),
        )

    # Survival ------------------------------------------------------------------------------------------------

    def principal_by_month(self) -> DataFrame:
        return balances.principal_by_month(self.daily, self.wide, self.as_of, self.n_months)

    @cached_property
    def survival(self) -> DataFrame:
        return survival.survival_table(self.wide, self.daily, self.outcomes, self.as_of, self.n_months, self.n_draws)

    def survival_backfill(self, dates: Sequence[str]) -> DataFrame:
        """The survival inputs as they stood on each date: one row per date and loan with a first draw before it.

        Balances at all dates are conditional sums in one pass over the daily movement.
        """
        first = F.col("funding1")
        cutoffs = {"_after_1": balances.anniversary(first, 1)} | {f"_at_{i}": F.lit(d).cast("date") for i, d in enumerate(dates)}
        fundings = [f"funding{k}" for k in range(1, self.n_draws + 1)]
        at = balances.principal_at_columns(self.daily, self.wide.select("loan_id", *fundings), cutoffs, carry=fundings)
        stood = [F.struct(F.lit(d).cast("date").alias("as_of"), F.col(f"_at_{i}").alias("principal")) for i, d in enumerate(dates)]
        rows = at.join(self.outcomes.select("loan_id", F.col("default_date").alias("_default")), "loan_id", "left")
        rows = rows.select("*", F.inline(F.array(*stood))).where(first < F.col("as_of"))
        drawn = [F.coalesce((F.col(f) < F.col("as_of")).cast("int"), F.lit(0)) for f in fundings]
        default = F.when(F.col("_default") < F.col("as_of"), F.col("_default"))
        months = F.least(survival.whole_months_between(first, F.date_sub("as_of", 1)), F.lit(self.n_months))
        return rows.select(
            "as_of",
            "loan_id",
            "funding1",
            sum(drawn).cast("int").alias("draws"),
            default.alias("default_date"),
            F.datediff(F.coalesce(default, "as_of"), first).alias("days"),
            months.cast("int").alias("months_observed"),
            F.when(balances.anniversary(first, 1) < F.col("as_of"), F.col("_after_1")).alias("principal_after_1"),
            "principal",
        )
