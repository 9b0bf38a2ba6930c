"""Job entry points: each reads the lending tables under ``root`` and returns one result as a DataFrame.

Every function takes ``(spark, root)`` plus keyword parameters with the reporting defaults, so a scheduler or a
notebook can call any of them the same way. Jobs that keep intermediate tables write them under the shared
checkpoint folder (``spark.checkpoint.dir``), or in the folder given as ``out``. Each run writes a new folder there
and becomes the current run of ``out`` (``sources.staging.current_run``) once it is complete. Jobs that take ``staged``
read the tables that an earlier run staged in that folder instead of building them again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawline.operators import (
    allocation,
    balances,
    cash_flows,
    chains,
    default_model,
    draws,
    forecast,
    installments,
    ledger,
    losses,
    movements,
    quality,
    reports,
    survival,
)
from drawline.plans.lending import REPORT_DATE, LendingReport, utilization_ratios
from drawline.session import configure, cut_lineage
from drawline.sources.staging import current_run, export_result, run_folder, stage_table
from drawline.sources.tables import LENDING_TABLES, LendingTables, inline_table, load_lending_tables

# The day used by the point-in-time principal job unless another is given.
POINT_IN_TIME = "2023-07-01"
YEARLY_RATE = 0.10  # at which cash flows are discounted
BACKFILL_DATES = tuple(f"{year}-01-01" for year in range(2020, 2026))


def _tables(spark: SparkSession, root: str) -> LendingTables:
    configure(spark)
    return load_lending_tables(spark, root)


def _report(spark: SparkSession, root: str, folder: str, staged: str | None = None, **how) -> LendingReport:
    """A report that stages its tables in ``folder`` and reads those that the current run in ``staged`` has."""
    earlier = current_run(spark, staged) if staged else None
    return LendingReport(_tables(spark, root), stage_folder=folder, earlier=earlier, **how)


# Draws ---------------------------------------------------------------------------------------------------------


def draw_sequence(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ids of each loan's first six funded draws and the days between them; staged for later results."""
    with run_folder(spark, "draw-sequence", out) as folder:
        return _report(spark, root, folder).draw_sequence()


def draw_sequence_by_date(spark: SparkSession, root: str) -> DataFrame:
    """The draw sequence numbered by funding date, flagging loans whose order differs from the id order."""
    return draws.draw_sequence_by_date(_tables(spark, root))


def draw_amounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Credit limit and first six draw amounts per loan with terms; staged for utilization."""
    with run_folder(spark, "draw-amounts", out) as folder:
        return stage_table(LendingReport(_tables(spark, root)).draw_amounts(), "draw_amounts", folder)


def draw_amounts_preview(spark: SparkSession, root: str) -> DataFrame:
    return LendingReport(_tables(spark, root)).draw_amounts_preview(100)


def funded_draws(spark: SparkSession, root: str) -> DataFrame:
    return draws.funded_draws(_tables(spark, root).draw_requests)


def first_funded_draw(spark: SparkSession, root: str) -> DataFrame:
    return draws.first_funded_draw(_tables(spark, root).draw_requests)


def next_funded_draw(spark: SparkSession, root: str) -> DataFrame:
    return draws.next_funded_draw(_tables(spark, root).draw_requests)


def draw_gap_days(spark: SparkSession, root: str) -> DataFrame:
    return draws.draw_gap_days(_tables(spark, root).draw_requests)


def draw_id_range(spark: SparkSession, root: str) -> DataFrame:
    return draws.draw_id_range(_tables(spark, root).draw_requests)


def draw_status_totals(spark: SparkSession, root: str) -> DataFrame:
    return draws.draw_status_totals(_tables(spark, root).draw_requests)


def draw_gap_summary(spark: SparkSession, root: str) -> DataFrame:
    return draws.draw_gap_summary(_tables(spark, root).draw_requests)


def approx_draw_gap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return draws.approx_draw_gap_quantiles(_tables(spark, root).draw_requests)


# Ledger --------------------------------------------------------------------------------------------------------


def account_classify(spark: SparkSession, root: str) -> DataFrame:
    return ledger.account_classify(_tables(spark, root).accounts)


def principal_accounts(spark: SparkSession, root: str) -> DataFrame:
    return ledger.principal_accounts(_tables(spark, root).accounts)


def entry_account_pairs(spark: SparkSession, root: str) -> DataFrame:
    return ledger.entry_account_pairs(_tables(spark, root))


def ledger_enrich(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The enriched financial ledger of product-6 loans, staged for the balance and survival results."""
    with run_folder(spark, "ledger-enrich", out) as folder:
        return _report(spark, root, folder).enriched


def ledger_by_effective_date(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The enriched ledger written in effective-date order (NULLs last, ties by entry id)."""
    ordered = ledger.sort_ledger(ledger.ledger_enrich(_tables(spark, root)))
    with run_folder(spark, "ledger-by-date", out) as path:
        # A global sort range-partitions the rows, so the written part files are in order, one range each.
        ordered.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    return ledger.sort_ledger(written).select(
        "entry_id", "loan_id", "accounting_date", "effective_date", "activity_id", "amount"
    )


def payment_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_breakdown(_tables(spark, root))


def account_balances_as_of(spark: SparkSession, root: str, as_of: str = REPORT_DATE) -> DataFrame:
    return reports.account_balances_as_of(_tables(spark, root), as_of)


def trial_balance_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.trial_balance_by_month(_tables(spark, root))


def cancelled_activity_pairs(spark: SparkSession, root: str) -> DataFrame:
    return reports.cancelled_activity_pairs(_tables(spark, root).activities)


def cancellation_chains(spark: SparkSession, root: str) -> DataFrame:
    return chains.cancellation_chains(_tables(spark, root).activities)


def payment_draw_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Each payment broken down by the draws that it repays, the oldest draw first."""
    return allocation.payment_draw_allocation(_tables(spark, root))


def backdated_postings(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.backdated_postings(t.activities, t.activity_types)


def draw_ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reports.draw_ledger_reconciliation(_tables(spark, root))


def memo_financial_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.memo_financial_reconciliation(t.entries, t.ledgers)


def activity_volume_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.activity_volume_by_month(_tables(spark, root))


def top_loans_by_entries(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.top_loans_by_entries(t.entries, t.activities, 10)


def interest_fee_income_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.interest_fee_income_by_month(_tables(spark, root))


def approx_active_borrowers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_active_borrowers_by_month(_tables(spark, root))


def approx_entry_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    entries = _tables(spark, root).entries
    q = draws.approx_quantiles(entries, "amount", "amount", ["entry_type_id"])
    return q.select("entry_type_id", "p", F.col("amount").cast("decimal(18,2)"))


# Balances ------------------------------------------------------------------------------------------------------


def principal_at_draw(spark: SparkSession, root: str) -> DataFrame:
    return LendingReport(_tables(spark, root)).principal_at_draw()


def draw_utilization(
    spark: SparkSession, root: str, out: str | None = None, on_zero: str = "null", staged: str | None = None
) -> DataFrame:
    """Utilization of the first six draws; stages its inputs and writes the result table."""
    with run_folder(spark, "utilization", out) as folder:
        report = _report(spark, root, folder, staged)
        amounts = stage_table(report.draw_amounts(), "draw_amounts", folder)
        at_draw = stage_table(report.principal_at_draw(), "draw_principal_ar", folder)
        return stage_table(utilization_ratios(at_draw, amounts, report.n_draws, on_zero), "draw_utilization", folder)


def headroom_at_draw(spark: SparkSession, root: str) -> DataFrame:
    return LendingReport(_tables(spark, root)).headroom_at_draw()


def utilization_all_draws(spark: SparkSession, root: str) -> DataFrame:
    return LendingReport(_tables(spark, root)).utilization_all_draws()


def overlimit_draws(spark: SparkSession, root: str) -> DataFrame:
    return LendingReport(_tables(spark, root)).overlimit_draws()


def point_in_time_principal(spark: SparkSession, root: str, cutoff: str = POINT_IN_TIME) -> DataFrame:
    daily = ledger.daily_principal_deltas(_tables(spark, root))
    return balances.principal_before_day(daily, cutoff)


def principal_running_balance(spark: SparkSession, root: str) -> DataFrame:
    return balances.running_balance(ledger.daily_principal_deltas(_tables(spark, root)))


def portfolio_principal_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.portfolio_principal_by_month(ledger.daily_principal_deltas(_tables(spark, root)))


def product_principal_by_month(spark: SparkSession, root: str) -> DataFrame:
    daily = ledger.daily_principal_deltas(_tables(spark, root), product_id=None)
    return reports.product_principal_by_month(daily)


def credit_line_usage_by_month(spark: SparkSession, root: str) -> DataFrame:
    report = LendingReport(_tables(spark, root))
    return reports.credit_line_usage_by_month(report.daily, report.wide)


def borrower_exposure(spark: SparkSession, root: str, as_of: str = REPORT_DATE) -> DataFrame:
    t = _tables(spark, root)
    return reports.borrower_exposure(t, ledger.daily_principal_deltas(t), as_of)


def loan_snapshot_as_of(spark: SparkSession, root: str, as_of: str = REPORT_DATE) -> DataFrame:
    t = _tables(spark, root)
    return reports.loan_snapshot_as_of(t, ledger.daily_principal_deltas(t), as_of)


def repayment_frequency_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.repayment_frequency_mix(_tables(spark, root).terms)


# Installments and survival -------------------------------------------------------------------------------------


def first_default(spark: SparkSession, root: str) -> DataFrame:
    return installments.first_default(_tables(spark, root).installments)


def loan_maturity(spark: SparkSession, root: str) -> DataFrame:
    return installments.loan_maturity(_tables(spark, root).installments)


def roll_rate_matrix(spark: SparkSession, root: str) -> DataFrame:
    return installments.roll_rate_matrix(_tables(spark, root).installments.distinct())


def installment_default_spells(spark: SparkSession, root: str) -> DataFrame:
    return installments.installment_default_spells(_tables(spark, root).installments.distinct())


def default_cures(spark: SparkSession, root: str) -> DataFrame:
    return installments.default_cures(_tables(spark, root).installments)


def monthly_anniversaries(spark: SparkSession, root: str, as_of: str = REPORT_DATE) -> DataFrame:
    first = draws.first_funded_draw(_tables(spark, root).draw_requests)
    return survival.monthly_anniversaries(first, as_of)


def principal_by_month(spark: SparkSession, root: str, as_of: str = REPORT_DATE) -> DataFrame:
    return LendingReport(_tables(spark, root), as_of=as_of).principal_by_month()


def _survival(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    return LendingReport(_tables(spark, root), as_of=as_of).survival


def survival_table(
    spark: SparkSession, root: str, as_of: str = REPORT_DATE, out: str | None = None, staged: str | None = None
) -> DataFrame:
    """The 41-column survival table, from the staged draw sequence and ledger, written to an output folder."""
    with run_folder(spark, "survival", out) as folder:
        return stage_table(_report(spark, root, folder, staged, as_of=as_of).survival, "survival_table", folder)


def survival_table_long(spark: SparkSession, root: str, as_of: str = REPORT_DATE) -> DataFrame:
    return survival.survival_table_long(_survival(spark, root, as_of), as_of)


def kaplan_meier_default(spark: SparkSession, root: str, as_of: str = REPORT_DATE) -> DataFrame:
    return survival.kaplan_meier_default(_survival(spark, root, as_of), as_of)


def vintage_default_rates(spark: SparkSession, root: str, as_of: str = REPORT_DATE) -> DataFrame:
    return survival.vintage_default_rates(_survival(spark, root, as_of), as_of)


def default_hazard_by_month(spark: SparkSession, root: str, as_of: str = REPORT_DATE) -> DataFrame:
    return survival.default_hazard_by_month(_survival(spark, root, as_of), as_of)


def months_on_book_at_default(spark: SparkSession, root: str, as_of: str = REPORT_DATE) -> DataFrame:
    return survival.months_on_book_at_default(_survival(spark, root, as_of))


def default_rate_by_frequency(spark: SparkSession, root: str, as_of: str = REPORT_DATE) -> DataFrame:
    return survival.default_rate_by_frequency(_survival(spark, root, as_of))


def _model_inputs(spark: SparkSession, root: str) -> DataFrame:
    """The survival table with one month of principal, written because fitting reads it many times."""
    # Each use has a reporting date of its own, so principal is wanted whatever its day.
    report = LendingReport(_tables(spark, root), as_of="9999-12-31", n_months=1)
    return cut_lineage(report.survival, spark, "model-inputs")


def survival_regression_fit(spark: SparkSession, root: str, as_of: str = REPORT_DATE) -> DataFrame:
    """The terms of the default model fitted to what was known by ``as_of``."""
    return default_model.survival_regression_fit(_model_inputs(spark, root), as_of)


def default_probability_next_year(spark: SparkSession, root: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Every line without a default by ``as_of``, with its chance to default within the next year."""
    return default_model.default_probability_next_year(_model_inputs(spark, root), as_of)


def default_model_backtest(spark: SparkSession, root: str, dates: tuple[str, ...] = ("2023-01-01", "2024-01-01")) -> DataFrame:
    """Defaults that the model expected in the year after each date, against those that came."""
    return default_model.default_model_backtest(_model_inputs(spark, root), list(dates))


def survival_backfill(
    spark: SparkSession, root: str, dates: Sequence[str] = BACKFILL_DATES, out: str | None = None, staged: str | None = None
) -> DataFrame:
    """The survival inputs as they stood on each date, from one staging, written as a table.

    With ``staged``, the tables of an earlier run serve all dates, and the raw ledger is not read.
    """
    with run_folder(spark, "survival-backfill", out) as folder:
        return stage_table(_report(spark, root, folder, staged).survival_backfill(dates), "survival_backfill", folder)


def approx_utilization_quantiles(spark: SparkSession, root: str) -> DataFrame:
    util = LendingReport(_tables(spark, root)).draw_utilization()
    cells = F.explode(F.array(*[F.col(f"draw{k}_perc_of_cl_left") for k in range(1, draws.N_DRAWS + 1)]))
    values = util.select(cells.alias("utilization"))
    return draws.approx_quantiles(values, "utilization", "utilization")


# Cash flows, losses and forecasts ------------------------------------------------------------------------------


def average_daily_principal_by_month(spark: SparkSession, root: str, as_of: str = REPORT_DATE) -> DataFrame:
    return movements.average_daily_principal_by_month(_tables(spark, root), as_of)


def loan_statements_by_month(spark: SparkSession, root: str, as_of: str = REPORT_DATE, out: str | None = None) -> DataFrame:
    """The monthly statement of every credit line, written as a table."""
    with run_folder(spark, "loan-statements", out) as folder:
        return stage_table(movements.loan_statements_by_month(_tables(spark, root), as_of), "loan_statements", folder)


def loan_npv(spark: SparkSession, root: str, rate: float = YEARLY_RATE, as_of: str = REPORT_DATE) -> DataFrame:
    return cash_flows.loan_npv(cash_flows.daily_cash_flows(_tables(spark, root), as_of), rate, as_of)


def new_line_npv(spark: SparkSession, root: str, rate: float = YEARLY_RATE, as_of: str = REPORT_DATE) -> DataFrame:
    t = _tables(spark, root)
    daily = cut_lineage(cash_flows.daily_cash_flows(t, as_of), spark, "daily-cash-flows")
    return cash_flows.new_line_npv(daily, t.terms, rate, as_of)


def delinquency_aging_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return losses.delinquency_aging_by_month(ledger.daily_principal_deltas(t), t.schedule)


def loss_given_default(spark: SparkSession, root: str, as_of: str = REPORT_DATE) -> DataFrame:
    t = _tables(spark, root)
    repaid = -movements.delta_of(*movements.REPAYMENTS)
    daily = movements.loan_movements(t, as_of, delta=movements.delta(), repaid=repaid)
    return losses.loss_given_default(daily, installments.first_default(t.installments), as_of)


def expected_credit_loss(spark: SparkSession, root: str, as_of: str = REPORT_DATE, out: str | None = None) -> DataFrame:
    """The provision for defaults expected within a year, per credit line that owes principal, written as a table."""
    t = _tables(spark, root)
    daily = cut_lineage(ledger.daily_principal_deltas(t), spark, "daily-principal")
    provision = losses.expected_credit_loss(
        balances.principal_before_day(daily, as_of),
        reports.loan_snapshot_as_of(t, daily, as_of),
        default_probability_next_year(spark, root, as_of),
        loss_given_default(spark, root, as_of),
    )
    with run_folder(spark, "credit-loss", out) as folder:
        return stage_table(provision, "expected_credit_loss", folder)


def draw_funding_forecast(spark: SparkSession, root: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Draws that each line is expected to make in the month that begins on ``as_of``, and the cash they need."""
    t = _tables(spark, root)
    return forecast.draw_funding_forecast(t, ledger.daily_principal_deltas(t), as_of)


# Whole runs and quality ----------------------------------------------------------------------------------------


def lending_report_run(spark: SparkSession, root: str, as_of: str = REPORT_DATE, out: str | None = None) -> DataFrame:
    """The whole lending report as one job: preview, utilization and survival table, written as tables.

    The draw sequence, the account classes and the enriched ledger are staged once and shared by the three
    results; the daily principal movement is staged as well, because utilization and the survival table both read
    it. Returns one row per delivered result with the number of rows written.
    """
    with run_folder(spark, "lending-report", out) as folder:
        report = _report(spark, root, folder, as_of=as_of)
        results = {
            "draw_amounts_preview": report.draw_amounts_preview(100),
            "draw_utilization": report.draw_utilization(),
            "survival_table": report.survival,
        }
        counts = [(name, export_result(df, f"{folder}/{name}")) for name, df in results.items()]
    return inline_table(spark, counts, "result string, rows bigint")


def lending_tables_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the ten raw tables, drop repeats, quarantine broken references, write clean and quarantined rows.

    Returns one row per table: rows read, exact repeats dropped, rows quarantined and rows kept.
    """
    t = _tables(spark, root)
    quarantined, summaries = [], []
    with run_folder(spark, "lending-load", out) as folder:
        flagged = quality.quarantine_rows(t)
        for name in LENDING_TABLES:
            # References are checked once: the clean rows, the quarantine and the counts read the checked table.
            rows = cut_lineage(flagged[name], spark, f"checked-{name}")
            data = [c for c in rows.columns if c != "reason"]
            clean = rows.where(F.col("reason").isNull()).select(*data)
            clean.write.mode("errorifexists").parquet(f"{folder}/clean/{name}")
            bad = rows.where(F.col("reason").isNotNull())
            quarantined.append(bad.select(F.lit(name).alias("table_name"), "reason", F.to_json(F.struct(*data)).alias("row")))
            summaries.append(_load_counts(name, getattr(t, name), rows))
        reduce(DataFrame.unionByName, quarantined).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return reduce(DataFrame.unionByName, summaries)


def _load_counts(name: str, raw: DataFrame, checked: DataFrame) -> DataFrame:
    """One row of counts: raw rows and checked rows are stacked and counted in one aggregate."""
    read = raw.select(F.lit(1).alias("_r"), F.lit(0).alias("_o"), F.lit(0).alias("_q"))
    once = checked.select(F.lit(0).alias("_r"), F.lit(1).alias("_o"), F.col("reason").isNotNull().cast("int").alias("_q"))
    counts = read.unionByName(once).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("_r", "_o", "_q")])
    return counts.select(
        F.lit(name).alias("table_name"),
        F.col("_r").alias("rows_read"),
        (F.col("_r") - F.col("_o")).alias("repeats_dropped"),
        F.col("_q").alias("rows_quarantined"),
        (F.col("_o") - F.col("_q")).alias("rows_kept"),
    )


def ledger_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Entries that cannot be booked to a loan balance, one row per reason; writes the quarantine table."""
    with run_folder(spark, "ledger-quarantine", out) as folder:
        flags = cut_lineage(quality.ledger_quarantine_flags(_tables(spark, root)), spark, "ledger-flags")
        quality.clean_ledger_entries(flags).write.mode("errorifexists").parquet(f"{folder}/clean_entries")
        return stage_table(quality.ledger_quarantine(flags), "quarantine", folder)


def loan_terms_dedup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per loan of loan_terms with its copy count; writes the deduplicated table and the repeated loans."""
    with run_folder(spark, "loan-terms", out) as folder:
        path = f"{folder}/loan_terms"
        quality.loan_terms_dedup(_tables(spark, root).loan_terms).write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path)
        written.where(F.col("copies") > 1).write.mode("errorifexists").parquet(f"{folder}/repeated_loans")
    return written


def reference_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.reference_integrity_report(_tables(spark, root))
