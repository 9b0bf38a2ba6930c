"""Merges into the enriched ledger on hand-made entries: what is stored, what is read, and what a correction changes."""

import datetime as dt

from drawline.operators.ledger import ledger_enrich
from drawline.plans.incremental import enriched_ledger, merge_enriched_entries
from drawline.sources.tables import SCHEMAS, LendingTables

DAY = dt.date(2024, 3, 1)
ROWS = {
    "loans": [(1, 10, "LOC-1", 6), (2, 20, "LOC-2", 3)],
    "loan_terms": [], "draw_requests": [], "installments": [],
    "accounts": [(1, "cash"), (2, "principal_current")],
    "entry_types": [(1, 2, 1), (3, 2, 77)],
    "ledgers": [(1, "financial"), (2, "memo")],
    "activity_types": [(1, "draw")],
    "activities": [(5, 1, 1, DAY, DAY, None), (6, 2, 1, DAY, DAY, None), (7, 1, 9, DAY, DAY, None)],
    # Two good ones, memo ledger, other product, unknown activity type, unknown account, unknown activity.
    "entries": [(1, 5, 1, 1, None), (2, 5, 1, 1, None), (3, 5, 1, 2, None), (4, 6, 1, 1, None), (5, 7, 1, 1, None), (6, 5, 3, 1, None), (7, 99, 1, 1, None)],
}


def tables(spark):
    return LendingTables(spark, **{name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in ROWS.items()})


def ids(df):
    return sorted(r["entry_id"] for r in df.select("entry_id").collect())


def test_a_merge_stores_one_row_per_entry(spark, tmp_path):
    t, path = tables(spark), str(tmp_path / "ledger")
    merge_enriched_entries(t, t.entries, path)
    assert ids(spark.read.parquet(path)) == [1, 2, 3, 4, 5, 6, 7]
    assert sorted(map(tuple, enriched_ledger(spark, path).collect())) == sorted(map(tuple, ledger_enrich(t).collect()))
    assert ids(enriched_ledger(spark, path)) == [1, 2]


def test_a_correction_adds_and_removes_entries(spark, tmp_path):
    t, path = tables(spark), str(tmp_path / "ledger")
    merge_enriched_entries(t, t.entries, path)
    # Entry 1 moves to the memo ledger, entry 3 to the financial one.
    corrected = spark.createDataFrame([(1, 5, 1, 2, None), (3, 5, 1, 1, None)], SCHEMAS["entries"])
    for _ in range(2):
        merge_enriched_entries(t, corrected, path)
        assert ids(enriched_ledger(spark, path)) == [2, 3]


def test_reading_shuffles_rows_before_it_sorts_them(spark, tmp_path):
    t, path = tables(spark), str(tmp_path / "ledger")
    merge_enriched_entries(t, t.entries, path)
    plan = enriched_ledger(spark, path)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [entry_id") == 1
