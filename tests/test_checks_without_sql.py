"""Results without DuckDB SQL, checked against brute-force computations or their stated guarantees."""

import bisect
from collections import Counter

import pytest
from pyspark.sql import functions as F

from drawline.operators import chains
from drawline.plans import jobs
from drawline.sources.staging import current_run
from drawline.sources.tables import SCHEMAS
from tests.compare import duckdb_result

QS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def rank_ok(values, p, v):
    values = sorted(values)
    n = len(values)
    below = bisect.bisect_left(values, v)
    at_or_below = bisect.bisect_right(values, v)
    return v in set(values) and below <= (p + 0.01) * n and at_or_below >= (p - 0.01) * n


@pytest.fixture(scope="module")
def root(testdata):
    return f"{testdata}/sf0.01"


def test_draw_gap_quantiles_have_small_rank_error(spark, root):
    gaps = [r["gap_days"] for r in jobs.draw_gap_days(spark, root).where("gap_days is not null").collect()]
    got = {r["p"]: r["gap_days"] for r in jobs.approx_draw_gap_quantiles(spark, root).collect()}
    assert sorted(got) == QS
    assert all(rank_ok(gaps, p, v) for p, v in got.items())


def test_entry_amount_quantiles_per_type(spark, root):
    _, rows = duckdb_result(root, "select entry_type_id, amount from entries where amount is not null")
    by_type = {}
    for t, a in rows:
        by_type.setdefault(t, []).append(a)
    got = jobs.approx_entry_amount_quantiles(spark, root).collect()
    assert len(got) == len(by_type) * len(QS)
    assert all(rank_ok(by_type[r["entry_type_id"]], r["p"], r["amount"]) for r in got)


def test_utilization_quantiles(spark, root):
    util = jobs.draw_utilization(spark, root)
    cells = util.select(F.explode(F.array(*[F.col(c) for c in util.columns[1:]])).alias("u")).where("u is not null")
    values = [r[0] for r in cells.collect()]
    got = jobs.approx_utilization_quantiles(spark, root).collect()
    assert all(rank_ok(values, r["p"], r["utilization"]) for r in got)


def test_active_borrowers_within_five_percent(spark, root):
    exact_sql = """
      select cast(date_trunc('month', a.accounting_date) as date) as month, count(distinct l.account_id) as n
      from entries e join activities a using (activity_id)
      join activity_types t using (activity_type_id) join entry_types et using (entry_type_id)
      join accounts da on da.account_id = et.debit_account_id join accounts ca on ca.account_id = et.credit_account_id
      join ledgers g using (ledger_id) join loans l on l.loan_id = a.source_id
      where l.product_id = 6 and g.ledger = 'financial' and a.accounting_date is not null group by 1"""
    _, exact = duckdb_result(root, exact_sql)
    exact = dict(exact)
    got = {r["month"]: r["borrowers"] for r in jobs.approx_active_borrowers_by_month(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_preview_rows_come_from_draw_amounts(spark, root):
    full = {r["loan_id"]: tuple(r) for r in jobs.draw_amounts(spark, root).collect()}
    preview = jobs.draw_amounts_preview(spark, root).collect()
    assert len(preview) == min(100, len(full))
    assert len({r["loan_id"] for r in preview}) == len(preview)
    assert all(full[r["loan_id"]] == tuple(r) for r in preview)


def test_lending_report_run_counts(spark, root):
    got = {r["result"]: r["rows"] for r in jobs.lending_report_run(spark, root).collect()}
    assert got == {
        "draw_amounts_preview": min(100, jobs.draw_amounts(spark, root).count()),
        "draw_utilization": jobs.draw_utilization(spark, root).count(),
        "survival_table": jobs.survival_table(spark, root).count(),
    }
    again = {r["result"]: r["rows"] for r in jobs.lending_report_run(spark, root).collect()}
    assert again == got


def test_lending_report_run_writes_the_standalone_results(spark, testdata, tmp_path):
    root = f"{testdata}/odd"
    out = str(tmp_path / "report")
    jobs.lending_report_run(spark, root, out=out)
    for name, standalone in [
        ("draw_utilization", jobs.draw_utilization(spark, root)),
        ("survival_table", jobs.survival_table(spark, root)),
    ]:
        written = spark.read.parquet(f"{current_run(spark, out)}/{name}")
        assert written.columns == standalone.columns
        assert written.exceptAll(standalone).count() == 0, name
        assert standalone.exceptAll(written).count() == 0, name


def test_loaded_tables_hold_what_the_counts_say(spark, testdata, tmp_path):
    root, out = f"{testdata}/odd", str(tmp_path / "load")
    counts = {r["table_name"]: r for r in jobs.lending_tables_load(spark, root, out=out).collect()}
    folder = current_run(spark, out)
    for name, own in counts.items():
        clean = spark.read.parquet(f"{folder}/clean/{name}")
        assert clean.count() == own["rows_kept"] and clean.columns == SCHEMAS[name].names
    bad = spark.read.parquet(f"{folder}/quarantine").collect()
    assert all(r["reason"] and r["row"] for r in bad)
    assert Counter(r["table_name"] for r in bad) == Counter({name: r["rows_quarantined"] for name, r in counts.items() if r["rows_quarantined"]})


def test_clean_entries_and_quarantine_share_out_the_ledger(spark, testdata, tmp_path):
    root, out = f"{testdata}/odd", str(tmp_path / "quarantine")
    # An entry without an amount is listed and stays in the ledger, where it counts as nothing.
    bad = {r["entry_id"] for r in jobs.ledger_quarantine(spark, root, out=out).where("reason != 'null_amount'").collect()}
    clean = [r["entry_id"] for r in spark.read.parquet(f"{current_run(spark, out)}/clean_entries").collect()]
    _, rows = duckdb_result(root, "select entry_id from entries")
    assert bad and sorted([*bad, *clean]) == sorted(i for i, in rows)


def brute_chains(acts):
    """Roots, depths and in-effect flags by walking links in plain Python."""
    ids = {a for a, _ in acts}
    parent = {a: c for a, c in acts if c is not None and c in ids}
    members = set(parent) | set(parent.values())
    out = {}
    for a in members:
        path, x = [], a
        while x in parent and x not in path:
            path.append(x)
            x = parent[x]
        if x not in parent:
            out[a] = [x, len(path)]
        elif x != a:
            out[a] = [None, None]
    children = {}
    for c, p in parent.items():
        children.setdefault(p, []).append(c)

    def effect(a):
        return not any(effect(c) for c in children.get(a, []) if c in out)

    return {a: (r, dpt, effect(a)) for a, (r, dpt) in out.items()}


def test_cancellation_chains_match_brute_force(spark):
    # Made-up activities: chains 1<-2<-3, a fork 10<-11, 10<-12<-13, a cycle 20<->21 with 22 leading into it,
    # and a reversal of a missing activity (30 -> 999).
    acts = [(1, None), (2, 1), (3, 2), (10, None), (11, 10), (12, 10), (13, 12), (20, 21), (21, 20), (22, 20),
            (30, 999), (40, None)]
    rows = [(a, 1, 1, None, None, c) for a, c in acts]
    df = spark.createDataFrame(rows, SCHEMAS["activities"])
    got = {r["activity_id"]: (r["root_activity_id"], r["depth"], r["in_effect"]) for r in chains.cancellation_chains(df).collect()}
    assert got == brute_chains(acts)
    assert got[22] == (None, None, True)
    assert got[1] == (1, 0, True) and got[2] == (1, 1, False) and got[10] == (10, 0, False)
