"""Data quality: repeated rows, broken references and entries that cannot be booked to a loan balance.

Reference checks are semi/anti joins against the parent tables as read. Lookup parents are tiny and broadcast;
loan and activity parents are shuffled once on their key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawline.operators.joins import lookup
from drawline.sources.tables import LendingTables


def flag_missing(child: DataFrame, column: str, parent: DataFrame, parent_key: str, flag: str, small: bool = False):
    """Add boolean ``flag``: true when ``column`` is non-NULL and not found among the parent's keys."""
    keys = parent.select(F.col(parent_key).alias("_ref"), F.lit(True).alias("_hit")).dropDuplicates(["_ref"])
    keys = lookup(keys) if small else keys
    joined = child.join(keys, F.col(column) == F.col("_ref"), "left")
    return joined.withColumn(flag, F.col(column).isNotNull() & F.col("_hit").isNull()).drop("_ref", "_hit")


def loan_terms_dedup(loan_terms: DataFrame) -> DataFrame:
    """One row per loan of loan_terms with its values and the number of copies."""
    return loan_terms.groupBy("loan_id").agg(
        F.first("original_credit_limit").alias("original_credit_limit"),
        F.first("repayment_frequency").alias("repayment_frequency"),
        F.count(F.lit(1)).alias("copies"),
    )


# Relationship name -> (child table, child column, parent table, parent key, parent is a lookup)
RELATIONSHIPS = [
    ("draw_requests.loan_id", "draw_requests", "loan_id", "loans", "loan_id", False),
    ("installments.loan_id", "installments", "loan_id", "loans", "loan_id", False),
    ("activities.source_id", "activities", "source_id", "loans", "loan_id", False),
    ("activities.activity_type_id", "activities", "activity_type_id", "activity_types", "activity_type_id", True),
    ("activities.cancels_activity_id", "activities", "cancels_activity_id", "activities", "activity_id", False),
    ("entries.activity_id", "entries", "activity_id", "activities", "activity_id", False),
    ("entries.entry_type_id", "entries", "entry_type_id", "entry_types", "entry_type_id", True),
    ("entries.ledger_id", "entries", "ledger_id", "ledgers", "ledger_id", True),
    ("entry_types.debit_account_id", "entry_types", "debit_account_id", "accounts", "account_id", True),
    ("entry_types.credit_account_id", "entry_types", "credit_account_id", "accounts", "account_id", True),
]


def reference_integrity_report(t: LendingTables) -> DataFrame:
    """Per relationship: child rows with a non-NULL reference, and how many find no parent."""
    parts = []
    for name, child, column, parent, key, small in RELATIONSHIPS:
        flagged = flag_missing(getattr(t, child).select(column), column, getattr(t, parent), key, "_miss", small)
        parts.append(
            flagged.where(F.col(column).isNotNull()).agg(
                F.lit(name).alias("relationship"),
                F.count(F.lit(1)).alias("child_rows"),
                F.count_if("_miss").alias("missing"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


LEDGER_REASONS = ["unknown_activity", "unknown_entry_type", "unknown_ledger", "unknown_loan", "null_amount",
                  "null_accounting_date"]


def ledger_quarantine_flags(t: LendingTables) -> DataFrame:
    """Every entry, all columns kept, with one boolean column per quarantine reason."""
    acts = t.activities.select(
        "activity_id", "source_id", "accounting_date", F.lit(True).alias("_act")
    )
    loans = t.loans.select(F.col("loan_id").alias("source_id"), F.lit(True).alias("_loan"))
    rows = (
        t.entries.join(acts, "activity_id", "left")
        .join(loans, "source_id", "left")
    )
    rows = flag_missing(rows, "entry_type_id", t.entry_types, "entry_type_id", "unknown_entry_type", small=True)
    rows = flag_missing(rows, "ledger_id", t.ledgers, "ledger_id", "unknown_ledger", small=True)
    found = F.col("_act").isNotNull()
    return rows.select(
        *t.entries.columns,
        (~found).alias("unknown_activity"),
        "unknown_entry_type",
        "unknown_ledger",
        (found & F.col("_loan").isNull()).alias("unknown_loan"),
        F.col("amount").isNull().alias("null_amount"),
        (found & F.col("accounting_date").isNull()).alias("null_accounting_date"),
    )


def ledger_quarantine(flags: DataFrame) -> DataFrame:
    """One row per flagged entry and reason that applies."""
    reasons = F.array(*[F.when(F.col(r), F.lit(r)) for r in LEDGER_REASONS])
    return flags.select("entry_id", "activity_id", F.explode(F.array_compact(reasons)).alias("reason")).select(
        "entry_id", "reason", "activity_id"
    )


def clean_ledger_entries(flags: DataFrame) -> DataFrame:
    """The flagged entries with no quarantine reason other than a NULL amount, without their flags."""
    blocking = reduce(lambda a, b: a | b, [F.col(r) for r in LEDGER_REASONS if r != "null_amount"])
    return flags.where(~blocking).drop(*LEDGER_REASONS)


def quarantine_rows(t: LendingTables) -> dict[str, DataFrame]:
    """For each table, its rows (repeats kept once) flagged with the first failing reference, or NULL."""
    out: dict[str, DataFrame] = {}
    draws = flag_missing(t.draw_requests, "loan_id", t.loans, "loan_id", "_bad")
    out["draw_requests"] = draws.withColumn("reason", F.when(F.col("_bad"), "unknown_loan")).drop("_bad")
    inst = flag_missing(t.installments.distinct(), "loan_id", t.loans, "loan_id", "_bad")
    out["installments"] = inst.withColumn("reason", F.when(F.col("_bad"), "unknown_loan")).drop("_bad")
    acts = flag_missing(t.activities, "source_id", t.loans, "loan_id", "_l")
    acts = flag_missing(acts, "activity_type_id", t.activity_types, "activity_type_id", "_t", small=True)
    acts = acts.withColumn("_l", F.col("_l") | F.col("source_id").isNull()).withColumn(
        "_t", F.col("_t") | F.col("activity_type_id").isNull()
    )
    out["activities"] = acts.withColumn(
        "reason", F.when(F.col("_l"), "unknown_loan").when(F.col("_t"), "unknown_activity_type")
    ).drop("_l", "_t")
    ent = flag_missing(t.entries, "activity_id", t.activities, "activity_id", "_a")
    ent = flag_missing(ent, "entry_type_id", t.entry_types, "entry_type_id", "_e", small=True)
    ent = flag_missing(ent, "ledger_id", t.ledgers, "ledger_id", "_g", small=True)
    out["entries"] = ent.withColumn(
        "reason",
        F.when(F.col("_a"), "unknown_activity").when(F.col("_e"), "unknown_entry_type").when(F.col("_g"), "unknown_ledger"),
    ).drop("_a", "_e", "_g")
    out["loan_terms"] = t.loan_terms.distinct().withColumn("reason", F.lit(None).cast("string"))
    for name in ["loans", "activity_types", "entry_types", "accounts", "ledgers"]:
        out[name] = getattr(t, name).withColumn("reason", F.lit(None).cast("string"))
    return out
