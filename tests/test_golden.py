"""The lending report reproduces the hand-worked results of the six-loan fixture."""

import pytest

from drawline.operators import ledger
from drawline.plans.lending import LendingReport
from tests import golden


@pytest.fixture(scope="module")
def report(spark):
    return LendingReport(golden.golden_tables(spark), as_of=golden.AS_OF)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) < 1e-12


def test_draw_sequence(report):
    assert rows(report.draw_sequence()) == golden.EXPECTED_DRAW_SEQUENCE


def test_draw_amounts(report):
    assert rows(report.draw_amounts()) == golden.EXPECTED_DRAW_AMOUNTS


def test_principal_at_draw(report):
    assert rows(report.principal_at_draw()) == golden.EXPECTED_PRINCIPAL_AT_DRAW


def test_draw_utilization(report):
    got = rows(report.draw_utilization())
    assert len(got) == len(golden.EXPECTED_UTILIZATION)
    for g, e in zip(got, golden.EXPECTED_UTILIZATION):
        assert all(close(a, b) for a, b in zip(g, e)), (g, e)


def test_zero_headroom_can_fail_the_job(report):
    with pytest.raises(Exception, match="zero headroom"):
        report.draw_utilization(on_zero="error").collect()


def test_survival_table(report):
    got = rows(report.survival)
    assert [r[:15] for r in got] == golden.EXPECTED_SURVIVAL_HEAD
    assert all(v is None for r in got for v in r[15:])
    assert len(report.survival.columns) == 41


def test_enriched_ledger(report):
    got = {r["entry_id"]: r for r in report.enriched.collect()}
    assert sorted(got) == [e for e in range(1, 19) if e not in (2, 14)]
    assert got[10]["debit_account_type"] is None


def test_sorted_ledger_orders_by_effective_date_then_id(report):
    got = [(r["effective_date"], r["entry_id"]) for r in ledger.sort_ledger(report.enriched).collect()]
    assert got == sorted(got)
