"""The double-entry ledger: account classes, enriched ledger rows and per-loan daily principal movement.

Each entry moves one amount from the credit account to the debit account of its entry type. Principal
outstanding is debits minus credits on the principal accounts (class AR with 'principal' in the code).

Join order matters at scale. The four lookups are tiny and broadcast after a size check; the ledger filter is applied
through its broadcast join before entries meet activities, so only financial-ledger entries are shuffled to the
activity join. Balances aggregate to one row per loan and day *before* meeting the loans table, so the master credit
line (a tenth of the ledger) reaches that join as at most one row per calendar day. Results with a row per entry join
the loans to the activities first, which are fewer, and the account codes last, so entries are shuffled once and as they
are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawline.functions.columns import (
    account_class,
    is_principal_code,
    signed_principal_delta,
)
from drawline.operators.joins import LOOKUP_MAX_BYTES, estimated_bytes, lookup
from drawline.sources.tables import TOTAL, LendingTables

PRODUCT_ID = 6
LEDGER = "financial"


def account_classify(accounts: DataFrame) -> DataFrame:
    """Every account with its class from the fixed map, NULL when the code is not mapped."""
    return accounts.select("account_id", "account", account_class(F.col("account")).alias("account_type"))


def principal_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts whose movements count toward outstanding principal."""
    return accounts.where(is_principal_code(F.col("account"))).select("account_id", "account")


def entry_accounts(t: LendingTables) -> DataFrame:
    """Entry types with both accounts' codes, classes and principal flags (inner joins, one per role).

    Accounts that come with their class, as a staged table of classes does, keep it.
    """
    acc = t.accounts if "account_type" in t.accounts.columns else account_classify(t.accounts)
    debit = acc.select(
        F.col("account_id").alias("debit_account_id"),
        F.col("account").alias("debit_account_cd"),
        F.col("account_type").alias("debit_account_type"),
    )
    credit = acc.select(
        F.col("account_id").alias("credit_account_id"),
        F.col("account").alias("credit_account_cd"),
        F.col("account_type").alias("credit_account_type"),
    )
    return (
        t.entry_types.join(lookup(debit), "debit_account_id", "inner")
        .join(lookup(credit), "credit_account_id", "inner")
        .withColumn("debit_principal", is_principal_code(F.col("debit_account_cd")))
        .withColumn("credit_principal", is_principal_code(F.col("credit_account_cd")))
    )


def entry_account_lookup(t: LendingTables) -> DataFrame:
    """``entry_accounts``, broadcast if the entry types behind it are small: it has a row for each of them at most."""
    accounts = entry_accounts(t)
    return F.broadcast(accounts) if estimated_bytes(t.entry_types) <= LOOKUP_MAX_BYTES else accounts


def entry_account_pairs(t: LendingTables) -> DataFrame:
    return entry_accounts(t).select(
        "entry_type_id", "debit_account_cd", "credit_account_cd", "debit_account_type", "credit_account_type"
    )


def ledger_lines(t: LendingTables, ledger: str | None = LEDGER) -> DataFrame:
    """Entries joined (inner) to their ledger, entry type, both accounts, activity and activity type.

    No loan filter yet: ``source_id`` is the loan. ``ledger=None`` keeps every ledger.
    """
    ledgers = t.ledgers if ledger is None else t.ledgers.where(F.col("ledger") == F.lit(ledger))
    entries = t.entries.join(lookup(ledgers), "ledger_id", "inner").join(entry_account_lookup(t), "entry_type_id", "inner")
    activities = t.activities.join(lookup(t.activity_types), "activity_type_id", "inner")
    return entries.join(activities, "activity_id", "inner").withColumn(
        "delta", signed_principal_delta(F.col("debit_principal"), F.col("credit_principal"), F.col("amount"))
    )


def product_loans(t: LendingTables, product_id: int | None = PRODUCT_ID) -> DataFrame:
    loans = t.loans.select("loan_id", "account_id", "loan_number", "product_id")
    return loans if product_id is None else loans.where(F.col("product_id") == F.lit(product_id))


LEDGER_ENRICH_COLUMNS = [
    "entry_id",
    "loan_id",
    "account_id",
    "loan_number",
    "product_id",
    "accounting_date",
    "effective_date",
    "activity_id",
    "cancels_activity_id",
    "activity_type",
    "debit_account_cd",
    "credit_account_cd",
    "debit_account_type",
    "credit_account_type",
    "amount",
]


def ledger_rows(
    t: LendingTables, product_id: int | None = PRODUCT_ID, ledger: str | None = LEDGER, how: str = "inner"
) -> DataFrame:
    """Entries of loans in ``loans`` (of one product unless product_id is None), with the columns of all tables they join.

    ``how="left"`` keeps every entry, with NULLs for what it lacks. The join on the loan id is skewed by the master credit
    line; adaptive execution splits that partition.
    """
    ledgers = t.ledgers if ledger is None else t.ledgers.where(F.col("ledger") == F.lit(ledger))
    loans = product_loans(t, product_id).withColumnRenamed("loan_id", "source_id")
    activities = t.activities.join(lookup(t.activity_types), "activity_type_id", "inner").join(loans, "source_id", "inner")
    return (
        t.entries.join(lookup(ledgers), "ledger_id", how)
        .join(activities.withColumnRenamed("source_id", "loan_id"), "activity_id", how)
        .join(entry_account_lookup(t), "entry_type_id", how)
    )


def ledger_enrich(
    t: LendingTables, product_id: int = PRODUCT_ID, ledger: str = LEDGER, flag: str | None = None
) -> DataFrame:
    """One row per financial-ledger entry of a product-6 loan with loan, dates, activity type and both accounts.

    With ``flag``, all other entries are returned too, and the column of that name tells which rows belong to the ledger.
    """
    if flag is None:
        return ledger_rows(t, product_id, ledger).select(*LEDGER_ENRICH_COLUMNS)
    # Each of these comes from another join and is never NULL where that join found a row.
    found = F.col("ledger").isNotNull() & F.col("loan_id").isNotNull() & F.col("debit_account_id").isNotNull()
    return ledger_rows(t, product_id, ledger, "left").select(*LEDGER_ENRICH_COLUMNS, found.alias(flag))


def sort_ledger(enriched: DataFrame) -> DataFrame:
    """Ledger rows in effective-date order (NULLs last), ties by entry id."""
    return enriched.orderBy(F.col("effective_date").asc_nulls_last(), F.col("entry_id").asc())


def daily_principal_deltas(
    t: LendingTables, product_id: int | None = PRODUCT_ID, ledger: str | None = LEDGER
) -> DataFrame:
    """One row per loan and accounting_date with ledger rows: the day's net principal movement and row count.

    Days that net to zero are kept, and so is a NULL-date group, so the frame also says which loans have ledger
    rows of any account. Aggregation happens before the loans join (partial aggregation runs map-side), so a busy
    loan contributes at most one row per day to every later join and window.
    """
    daily = (
        ledger_lines(t, ledger)
        .groupBy(F.col("source_id").alias("loan_id"), "accounting_date")
        .agg(F.sum("delta").cast(TOTAL).alias("delta"), F.count(F.lit(1)).alias("ledger_rows"))
    )
    loans = product_loans(t, product_id).select("loan_id", "product_id")
    return daily.join(loans, "loan_id", "inner")


def daily_from_enriched(enriched: DataFrame) -> DataFrame:
    """The daily principal frame rebuilt from an enriched (already filtered) ledger, such as a staged one."""
    delta = signed_principal_delta(
        is_principal_code(F.col("debit_account_cd")), is_principal_code(F.col("credit_account_cd")), F.col("amount")
    )
    return enriched.groupBy("loan_id", "accounting_date").agg(
        F.sum(delta).cast(TOTAL).alias("delta"),
        F.count(F.lit(1)).alias("ledger_rows"),
        F.first("product_id").alias("product_id"),
    )
