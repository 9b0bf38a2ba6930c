"""Incremental maintenance: merging ledger corrections by entry id, and refreshing the survival table for the
loans that new rows touch.

Both keep their target as a Parquet table merged with ``streaming.sinks.upsert_by_key``: a merge appends only the rows
that changed, becomes visible when it is logged, and can be repeated without changing the result, so the target
survives restarts between merges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawline.operators import ledger
from drawline.plans.lending import REPORT_DATE, LendingReport
from drawline.sources.tables import LendingTables
from drawline.streaming.sinks import read_table, upsert_by_key


def activities_of(activities: DataFrame, entries: DataFrame) -> DataFrame:
    """The activities in the range of ids that a batch of entries belongs to.

    Activities are stored in the order of their ids, so a scan skips the parts of the table outside the range.
    """
    low, high = entries.agg(F.min("activity_id"), F.max("activity_id")).first()
    return activities.where(F.col("activity_id").between(low, high))


def merge_enriched_entries(t: LendingTables, batch: DataFrame, target: str) -> None:
    """Merge a batch of new or corrected entries into the enriched financial ledger table at ``target``.

    Every entry id of the batch is replaced; an entry whose new version no longer qualifies is removed. One pass over the
    batch finds both kinds.
    """
    current = t.replace(entries=batch, activities=activities_of(t.activities, batch))
    upsert_by_key(ledger.ledger_enrich(current, flag="in_ledger"), target, ["entry_id"], keep="in_ledger")


def enriched_ledger(spark: SparkSession, target: str) -> DataFrame:
    return read_table(spark, target)


def stored_survival(spark: SparkSession, target: str) -> DataFrame:
    """The live rows of a survival table kept by ``store_survival`` and ``refresh_survival``."""
    return read_table(spark, target)


def touched_loans(t: LendingTables, new: dict[str, DataFrame]) -> DataFrame:
    """Loans named by new rows of any table; entries name theirs through their activity."""
    parts = []
    if "activities" in new:
        parts.append(new["activities"].select(F.col("source_id").alias("loan_id")))
    if "entries" in new:
        activities = t.activities.select("activity_id", F.col("source_id").alias("loan_id"))
        if "activities" in new:
            activities = activities.unionByName(new["activities"].select("activity_id", F.col("source_id").alias("loan_id")))
        parts.append(new["entries"].select("activity_id").join(activities, "activity_id", "inner").select("loan_id"))
    for name in ("loans", "draw_requests", "installments", "loan_terms"):
        if name in new:
            parts.append(new[name].select("loan_id"))
    return reduce(DataFrame.unionByName, parts).where(F.col("loan_id").isNotNull()).distinct()


def restrict_to_loans(t: LendingTables, loans: DataFrame) -> LendingTables:
    """The tables cut down to the rows that a set of loans' results depend on."""
    ids = loans.select("loan_id")
    activities = t.activities.join(ids.withColumnRenamed("loan_id", "source_id"), "source_id", "left_semi")
    return t.replace(
        loans=t.loans.join(ids, "loan_id", "left_semi"),
        loan_terms=t.loan_terms.join(ids, "loan_id", "left_semi"),
        draw_requests=t.draw_requests.join(ids, "loan_id", "left_semi"),
        installments=t.installments.join(ids, "loan_id", "left_semi"),
        activities=activities,
        entries=t.entries.join(activities.select("activity_id"), "activity_id", "left_semi"),
    )


def store_survival(t: LendingTables, target: str, as_of: str | None = REPORT_DATE) -> None:
    """Compute the survival table and store it as a mergeable table."""
    upsert_by_key(LendingReport(t, as_of=as_of).survival, target, ["loan_id"])


def refresh_survival(
    t_before: LendingTables, new: dict[str, DataFrame], target: str, as_of: str | None = REPORT_DATE
) -> DataFrame:
    """Add new rows to the tables, recompute the survival rows of the loans they touch, merge them into target.

    Loans without new rows keep their stored rows. Returns the touched loan ids.
    """
    combined = t_before.replace(**{name: getattr(t_before, name).unionByName(df) for name, df in new.items()})
    touched = touched_loans(t_before, new)
    rows = LendingReport(restrict_to_loans(combined, touched), as_of=as_of).survival
    upsert_by_key(rows, target, ["loan_id"], replaced=touched)
    return touched
