"""Ledger and portfolio reports: trial balances, payment splits, reversals, reconciliations and monthly totals.

Monthly portfolio totals never build a loans-by-months grid. Each daily delta is placed at the first month start
that counts it (the month start after its posting day), totals per month start are accumulated over the month
grid, and per-loan states are turned into +1/-1 events at the month starts where they begin and end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawline.functions.columns import month_start, next_month_start, zero_if_null_total
from drawline.operators.joins import lookup
from drawline.operators.ledger import entry_account_lookup, ledger_lines, ledger_rows, product_loans
from drawline.session import cut_lineage
from drawline.sources.tables import TOTAL, LendingTables

GRID_START = "2018-01-01"
GRID_END = "2025-01-01"

# The month grid has one row per month start: it is bounded by the calendar span, so a window over it is safe.


def month_grid(spark, start: str = GRID_START, end: str = GRID_END) -> DataFrame:
    """One row per month start from start to end inclusive."""
    seq = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("interval 1 month"))
    return spark.range(1).select(F.explode(seq).alias("month_start"))


def grid_bucket(day: Column, start: str, end: str) -> Column:
    """The first grid month start that counts a booking on ``day``, clamped to the grid start."""
    return F.greatest(next_month_start(day), F.lit(start).cast("date"))


def _legs(t: LendingTables) -> DataFrame:
    """Both sides of every entry joined to activities, entry types, accounts and ledgers: one row per side."""
    accounts = entry_account_lookup(t).select("entry_type_id", "debit_account_cd", "credit_account_cd")
    rows = (
        t.entries.join(lookup(t.ledgers), "ledger_id", "inner")
        .join(accounts, "entry_type_id", "inner")
        .join(t.activities.select("activity_id", "accounting_date"), "activity_id", "inner")
    )
    sides = F.array(
        F.struct(F.col("debit_account_cd").alias("account"), F.lit(True).alias("is_debit")),
        F.struct(F.col("credit_account_cd").alias("account"), F.lit(False).alias("is_debit")),
    )
    return rows.select("ledger", "accounting_date", "amount", F.explode(sides).alias("_s")).select(
        "ledger", "accounting_date", "amount", "_s.account", "_s.is_debit"
    )


def _debit_credit(legs: DataFrame, keys: list) -> DataFrame:
    debits = zero_if_null_total(F.sum(F.when(F.col("is_debit"), F.col("amount"))))
    credits = zero_if_null_total(F.sum(F.when(~F.col("is_debit"), F.col("amount"))))
    return (
        legs.groupBy(*keys)
        .agg(debits.alias("debits"), credits.alias("credits"))
        .withColumn("net", (F.col("debits") - F.col("credits")).cast(TOTAL))
    )


def account_balances_as_of(t: LendingTables, as_of: str) -> DataFrame:
    """Trial balance per ledger and account code over entries booked before as_of."""
    legs = _legs(t).where(F.col("accounting_date") < F.lit(as_of).cast("date"))
    return _debit_credit(legs, ["ledger", "account"])


def trial_balance_by_month(t: LendingTables) -> DataFrame:
    legs = _legs(t).where(F.col("accounting_date").isNotNull())
    return _debit_credit(legs, ["ledger", "account", month_start(F.col("accounting_date")).alias("month")]).select(
        "ledger", "account", "month", "debits", "credits", "net"
    )


PAYMENT_BUCKETS = {
    "principal_paid": ["principal_current", "principal_past_due", "principal_called_due"],
    "interest_paid": ["interest_current", "interest_past_due"],
    "fee_paid": ["fee_current", "fee_past_due"],
}


def payment_breakdown(t: LendingTables) -> DataFrame:
    """Each product-6 payment split by the credit account of its entries.

    Entries are summed per activity first, so a busy loan meets the loans table as one row per payment.
    """
    rows = ledger_lines(t).withColumnRenamed("source_id", "loan_id").where(F.col("activity_type") == F.lit("payment"))
    named = [c for codes in PAYMENT_BUCKETS.values() for c in codes]
    aggs = [
        zero_if_null_total(F.sum(F.when(F.col("credit_account_cd").isin(codes), F.col("amount")))).alias(name)
        for name, codes in PAYMENT_BUCKETS.items()
    ]
    other = ~F.coalesce(F.col("credit_account_cd").isin(named), F.lit(False))
    aggs.append(zero_if_null_total(F.sum(F.when(other, F.col("amount")))).alias("other_paid"))
    out = rows.groupBy("activity_id", "loan_id", "accounting_date").agg(*aggs)
    out = out.join(product_loans(t).select("loan_id"), "loan_id").select("activity_id", *[c for c in out.columns if c != "activity_id"])
    total = sum(F.col(c) for c in ["principal_paid", "interest_paid", "fee_paid", "other_paid"])
    return out.withColumn("total", total.cast(TOTAL))


def cancelled_activity_pairs(activities: DataFrame) -> DataFrame:
    """Each reversal with the existing activity it cancels, whether both are on the same loan, and the delay."""
    target = activities.select(
        F.col("activity_id").alias("cancels_activity_id"),
        F.col("source_id").alias("cancelled_loan_id"),
        F.col("accounting_date").alias("cancelled_date"),
    )
    return (
        activities.where(F.col("cancels_activity_id").isNotNull())
        .join(target, "cancels_activity_id", "inner")
        .select(
            "activity_id",
            F.col("cancels_activity_id").alias("cancelled_activity_id"),
            F.col("source_id").alias("loan_id"),
            "cancelled_loan_id",
            (F.col("source_id") == F.col("cancelled_loan_id")).alias("same_loan"),
            F.datediff("accounting_date", "cancelled_date").alias("lag_days"),
        )
    )


def backdated_postings(activities: DataFrame, activity_types: DataFrame) -> DataFrame:
    return (
        activities.where(F.col("accounting_date") > F.col("effective_date"))
        .join(lookup(activity_types), "activity_type_id", "left")
        .select(
            "activity_id",
            F.col("source_id").alias("loan_id"),
            "activity_type",
            "accounting_date",
            "effective_date",
            F.datediff("accounting_date", "effective_date").alias("days_late"),
        )
    )


def draw_ledger_reconciliation(t: LendingTables) -> DataFrame:
    """Funded draw amounts against draw bookings to principal_current, per loan and day.

    Both sides are stacked and aggregated together rather than full-outer-joined: partial aggregation keeps a
    busy loan cheap, and no side is shuffled twice.
    """
    funded = t.draw_requests.where((F.col("pending") == F.lit(False)) & F.col("funding_date").isNotNull()).select(
        "loan_id",
        F.col("funding_date").alias("day"),
        F.col("amount").alias("_funded"),
        F.lit(None).cast("decimal(18,2)").alias("_booked"),
    )
    types = t.activity_types.where(F.col("activity_type") == F.lit("draw"))
    accounts = t.accounts.where(F.col("account") == F.lit("principal_current")).select(F.col("account_id").alias("debit_account_id"))
    ledgers = t.ledgers.where(F.col("ledger") == F.lit("financial"))
    booked = (
        t.entries.join(lookup(ledgers), "ledger_id", "inner")
        .join(lookup(t.entry_types), "entry_type_id", "inner")
        .join(lookup(accounts), "debit_account_id", "inner")
        .join(t.activities.join(lookup(types), "activity_type_id", "inner"), "activity_id", "inner")
        .select(
            F.col("source_id").alias("loan_id"),
            F.col("effective_date").alias("day"),
            F.lit(None).cast("decimal(18,2)").alias("_funded"),
            F.col("amount").alias("_booked"),
        )
    )
    return (
        funded.unionByName(booked)
        .groupBy("loan_id", "day")
        .agg(
            zero_if_null_total(F.sum("_funded")).alias("funded_amount"),
            zero_if_null_total(F.sum("_booked")).alias("booked_amount"),
        )
        .withColumn("difference", (F.col("booked_amount") - F.col("funded_amount")).cast(TOTAL))
    )


def memo_financial_reconciliation(entries: DataFrame, ledgers: DataFrame) -> DataFrame:
    both = ledgers.where(F.col("ledger").isin("financial", "memo"))
    rows = entries.join(lookup(both), "ledger_id", "inner")
    fin = zero_if_null_total(F.sum(F.when(F.col("ledger") == "financial", F.col("amount"))))
    memo = zero_if_null_total(F.sum(F.when(F.col("ledger") == "memo", F.col("amount"))))
    return (
        rows.groupBy("activity_id")
        .agg(fin.alias("financial_amount"), memo.alias("memo_amount"))
        .withColumn("difference", (F.col("financial_amount") - F.col("memo_amount")).cast(TOTAL))
    )


def activity_volume_by_month(t: LendingTables) -> DataFrame:
    """Monthly counts of activities, their entries (any ledger) and entry amounts, by activity type."""
    per_activity = t.entries.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("_entries"), F.sum("amount").alias("_amount")
    )
    rows = (
        t.activities.where(F.col("accounting_date").isNotNull())
        .join(lookup(t.activity_types), "activity_type_id", "left")
        .join(per_activity, "activity_id", "left")
    )
    return rows.groupBy("activity_type", month_start(F.col("accounting_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("activities"),
        F.coalesce(F.sum("_entries"), F.lit(0)).cast("long").alias("entries"),
        zero_if_null_total(F.sum("_amount")).alias("amount"),
    )


def top_loans_by_entries(entries: DataFrame, activities: DataFrame, n: int = 10) -> DataFrame:
    """The n loans with the most ledger entries (ties to the smaller loan id), ranked 1..n."""
    counts = (
        entries.select("activity_id")
        .join(activities.select("activity_id", "source_id"), "activity_id", "inner")
        .groupBy(F.col("source_id").alias("loan_id"))
        .agg(F.count(F.lit(1)).alias("entries"))
    )
    top = counts.orderBy(F.col("entries").desc(), F.col("loan_id").asc()).limit(n)
    # At most n rows: numbering them in one ordered window is bounded.
    w = Window.orderBy(F.col("entries").desc(), F.col("loan_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "loan_id", "entries")


def interest_fee_income_by_month(t: LendingTables) -> DataFrame:
    rows = ledger_rows(t).where(F.col("accounting_date").isNotNull())
    amount = F.coalesce(F.col("amount"), F.lit(0))

    def income(code: str) -> Column:
        credited = F.when(F.col("credit_account_cd") == code, amount).otherwise(0)
        debited = F.when(F.col("debit_account_cd") == code, amount).otherwise(0)
        return F.sum(credited - debited).cast(TOTAL)

    return rows.groupBy(month_start(F.col("accounting_date")).alias("month")).agg(
        income("interest_revenue").alias("interest_income"), income("fee_revenue").alias("fee_income")
    )


def approx_active_borrowers_by_month(t: LendingTables) -> DataFrame:
    rows = ledger_rows(t).where(F.col("accounting_date").isNotNull())
    return rows.groupBy(month_start(F.col("accounting_date")).alias("month")).agg(
        F.approx_count_distinct("account_id", rsd=0.01).alias("borrowers")
    )


def accumulate_on_grid(events: DataFrame, value_cols: list[str], start: str, end: str, keys: list[str] | None = None):
    """Per grid month start (and key), the running total of each value column over events at or before it."""
    keys = keys or []
    spark = events.sparkSession
    grid = month_grid(spark, start, end)
    per_month = events.groupBy(*keys, "month_start").agg(*[F.sum(c).alias(c) for c in value_cols])
    if keys:
        # Written once: a row per key and month that is read for the keys and for the totals.
        per_month = cut_lineage(per_month, spark, "per-month")
        # One grid per key value: keys here are a handful of products, so the expansion is bounded by the calendar.
        base = per_month.select(*keys).distinct().select(
            *keys,
            F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("interval 1 month"))).alias(
                "month_start"
            ),
        )
    else:
        base = grid
    w = Window.partitionBy(*keys).orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    # Keys may be NULL (a loan without a product): match them null-safely.
    pm = per_month.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("month_start").alias("_m"), *value_cols)
    cond = F.col("month_start") == F.col("_m")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    joined = base.join(pm, cond, "left")
    return joined.select(
        *keys, "month_start", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(c) for c in value_cols]
    )


def portfolio_principal_by_month(daily: DataFrame, start: str = GRID_START, end: str = GRID_END) -> DataFrame:
    """Total principal and the number of loans with non-zero principal before each month start."""
    dated = daily.where(F.col("accounting_date").isNotNull())
    # Per loan: balance after each month with bookings, valid from the next month start until the next change.
    changes = dated.groupBy("loan_id", grid_bucket(F.col("accounting_date"), start, end).alias("month_start")).agg(
        F.sum("delta").alias("_d")
    )
    per_loan = Window.partitionBy("loan_id").orderBy("month_start")
    states = changes.select(
        "month_start",
        "_d",
        F.sum("_d").over(per_loan.rowsBetween(Window.unboundedPreceding, 0)).alias("_bal"),
        F.lead("month_start").over(per_loan).alias("_until"),
    )
    counts = F.when(F.col("_bal") != 0, 1).otherwise(0)
    begins = F.struct("month_start", F.col("_d").cast(TOTAL).alias("total"), counts.alias("nonzero"))
    ends = F.struct(F.col("_until").alias("month_start"), F.lit(None).cast(TOTAL).alias("total"), (-counts).alias("nonzero"))
    events = states.select(F.inline(F.array(begins, ends))).where(F.col("month_start") <= F.lit(end).cast("date"))
    acc = accumulate_on_grid(events, ["total", "nonzero"], start, end)
    return acc.select(
        "month_start",
        F.col("total").cast(TOTAL).alias("total_principal"),
        F.col("nonzero").cast("long").alias("loans_nonzero"),
    )


def product_principal_by_month(daily_all: DataFrame, start: str = GRID_START, end: str = GRID_END) -> DataFrame:
    """Total principal before each month start per product (all products, NULL product its own group)."""
    bucket = grid_bucket(F.col("accounting_date"), start, end)
    counts = F.col("accounting_date").isNotNull() & (bucket <= F.lit(end).cast("date"))
    # A movement that no month start counts adds nothing, but its product still gets its rows.
    events = daily_all.select(
        "product_id",
        F.when(counts, bucket).otherwise(F.lit(start).cast("date")).alias("month_start"),
        F.when(counts, F.col("delta")).otherwise(F.lit(0)).cast(TOTAL).alias("total"),
    )
    acc = accumulate_on_grid(events, ["total"], start, end, keys=["product_id"])
    return acc.select("product_id", "month_start", F.col("total").cast(TOTAL).alias("total_principal"))


def credit_line_usage_by_month(
    daily: DataFrame, wide: DataFrame, start: str = GRID_START, end: str = GRID_END
) -> DataFrame:
    """Principal over credit limits of lines already funded, at each month start.

    A line counts from the first month start after its first draw. A delta counts at month starts after both its
    posting day and the line's entry, so each delta and each line is placed once and accumulated over the grid.
    """
    lines = wide.where((F.col("original_credit_limit") > 0) & F.col("funding1").isNotNull()).select(
        "loan_id",
        F.col("original_credit_limit").cast(TOTAL).alias("_limit"),
        grid_bucket(F.col("funding1"), start, end).alias("_enter"),
    )
    counted = F.greatest(grid_bucket(F.col("accounting_date"), start, end), F.col("_enter"))
    monthly = (
        daily.join(lines, "loan_id", "inner")
        .groupBy("loan_id", "_limit", "_enter", F.when(F.col("accounting_date").isNotNull(), counted).alias("_month"))
        .agg(F.sum("delta").cast(TOTAL).alias("_d"))
    )
    # The first of a loan's rows brings its line along.
    first = F.row_number().over(Window.partitionBy("loan_id").orderBy("_month")) == 1
    rows = monthly.select("*", F.when(first, F.col("_enter")).alias("_line"))
    none = F.lit(None).cast(TOTAL)
    delta = F.struct(F.col("_month").alias("month_start"), F.lit(0).alias("lines"), none.alias("total_limit"), F.col("_d").alias("principal"))
    line = F.struct(F.col("_line").alias("month_start"), F.lit(1).alias("lines"), F.col("_limit").alias("total_limit"), none.alias("principal"))
    events = rows.select(F.inline(F.array(delta, line))).where(F.col("month_start") <= F.lit(end).cast("date"))
    acc = accumulate_on_grid(events, ["lines", "principal", "total_limit"], start, end)
    return acc.select(
        "month_start",
        F.col("lines").cast("long").alias("lines"),
        F.col("principal").cast(TOTAL).alias("principal"),
        F.col("total_limit").cast(TOTAL).alias("total_limit"),
        F.when(F.col("lines") > 0, F.col("principal").cast("double") / F.col("total_limit").cast("double")).alias(
            "usage"
        ),
    )


def borrower_exposure(t: LendingTables, daily: DataFrame, as_of: str, product_id: int = 6) -> DataFrame:
    """Per borrower with a product-6 line: lines, principal before as_of and total credit limit."""
    loans = t.loans.where(F.col("product_id") == F.lit(product_id)).select("loan_id", "account_id")
    principal = daily.groupBy("loan_id").agg(
        F.sum(F.when(F.col("accounting_date") < F.lit(as_of).cast("date"), F.col("delta"))).alias("_p")
    )
    rows = loans.join(principal, "loan_id", "left").join(
        t.terms.select("loan_id", "original_credit_limit"), "loan_id", "left"
    )
    return rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("loans"),
        zero_if_null_total(F.sum("_p")).alias("principal"),
        F.sum("original_credit_limit").cast(TOTAL).alias("total_limit"),
    )


def loan_snapshot_as_of(t: LendingTables, daily: DataFrame, as_of: str) -> DataFrame:
    """One status row per loan as of a day: principal, funded draws so far, last posting and default status."""
    day = F.lit(as_of).cast("date")
    principal = daily.groupBy("loan_id").agg(F.sum(F.when(F.col("accounting_date") < day, F.col("delta"))).alias("_p"))
    drawn = (
        t.draw_requests.where((F.col("pending") == F.lit(False)) & (F.col("funding_date") < day))
        .groupBy("loan_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    posted = (
        t.activities.where(F.col("accounting_date") < day)
        .groupBy(F.col("source_id").alias("loan_id"))
        .agg(F.max("accounting_date").alias("last_posting"))
    )
    latest = (
        t.schedule.where(F.col("installment_due_date") < day)
        .groupBy("loan_id")
        .agg(F.max(F.struct("installment_due_date", "installment_id", "current_default")).alias("_l"))
    )
    return (
        t.loans.select("loan_id")
        .join(principal, "loan_id", "left")
        .join(drawn, "loan_id", "left")
        .join(posted, "loan_id", "left")
        .join(latest, "loan_id", "left")
        .select(
            "loan_id",
            zero_if_null_total(F.col("_p")).alias("principal"),
            F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("funded_draws"),
            "last_posting",
            F.col("_l.current_default").alias("in_default"),
        )
    )


def repayment_frequency_mix(terms: DataFrame) -> DataFrame:
    from drawline.functions.columns import normalized_frequency

    return terms.groupBy(normalized_frequency(F.col("repayment_frequency")).alias("frequency")).agg(
        F.count_distinct("loan_id").alias("loans"), F.sum("original_credit_limit").cast(TOTAL).alias("total_limit")
    )
