"""Payments matched with draws: hand-worked loans, a plain walk over many, and the ledger's own rules."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from drawline.operators.allocation import settle_in_order
from drawline.plans import jobs
from tests.compare import duckdb_result
from tests.golden import m

SCHEMA = "loan_id long, activity_id long, accounting_date date, cents long"


def day(n):
    return None if n is None else dt.date(2020, 1, 1) + dt.timedelta(n)


def test_hand_worked_loans(spark):
    # Made-up activities. Loan 1: a payment before any draw, one over two draws, one that repays too much, and an
    # undated draw that therefore comes last. Loan 2: nothing drawn. Loan 3: nothing repaid.
    rows = [(1, 1, day(0), -1000), (1, 2, day(5), 3000), (1, 3, day(3), 2500), (1, 4, day(7), -3000), (1, 5, day(8), -9000),
            (1, 6, None, 500), (2, 7, day(1), -250), (3, 8, day(1), 100)]
    found = settle_in_order(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, 1, 3, m("10.00")), (1, 4, 3, m("15.00")), (1, 4, 2, m("15.00")), (1, 5, 2, m("15.00")), (1, 5, 6, m("5.00")),
        (1, 5, None, m("70.00")), (2, 7, None, m("2.50")),
    ], key=str)


def walk(rows):
    """Settle payments one after another against a queue of draws."""
    out, by_loan = {}, defaultdict(list)
    for loan, activity, date, cents in rows:
        by_loan[loan].append((date is None, date or dt.date.min, activity, cents))
    for loan, own in by_loan.items():
        own.sort()
        queue = [[a, c] for *_, a, c in own if c > 0][::-1]
        for *_, payment, cents in own:
            left = -cents
            while left > 0:
                draw = queue[-1] if queue else [None, left]
                part = min(left, draw[1])
                out[loan, payment, draw[0]] = Decimal(part) / 100
                left -= part
                draw[1] -= part
                if queue and not draw[1]:
                    queue.pop()
    return out


def test_equals_a_plain_walk_with_a_busy_loan(spark):
    rng = random.Random(5)
    rows = [(rng.choice([0, 0, rng.randrange(40)]), i, rng.choice([None, *map(day, range(300))]), rng.choice([1, -1]) * rng.choice([1, 5, 100, rng.randrange(1, 10**6)]))
            for i in rng.sample(range(10**6), 4000)]
    found = settle_in_order(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len({tuple(r)[:3] for r in found})
    assert {tuple(r)[:3]: r["settled"] for r in found} == walk(rows)


def test_allocation_of_the_ledger(spark, testdata):
    root = f"{testdata}/odd"
    principal = "('principal_current', 'principal_past_due', 'principal_called_due')"
    _, moved = duckdb_result(root, f"""
        select a.source_id, a.activity_id, a.accounting_date, t.activity_type,
          sum(coalesce(e.amount, 0) * ((d.account in {principal})::int - (c.account in {principal})::int))
        from entries e join activities a using (activity_id) join activity_types t using (activity_type_id)
        join entry_types x using (entry_type_id) join accounts d on d.account_id = x.debit_account_id
        join accounts c on c.account_id = x.credit_account_id join ledgers g using (ledger_id)
        join loans l on l.loan_id = a.source_id where l.product_id = 6 and g.ledger = 'financial' group by all""")
    cancelled = {r["activity_id"] for r in jobs.cancellation_chains(spark, root).where("not in_effect").collect()}
    rows = [(loan, a, date, int(cents * 100)) for loan, a, date, kind, cents in moved
            if a not in cancelled and (kind == "draw" and cents > 0 or kind == "payment" and cents < 0)]
    result = jobs.payment_draw_allocation(spark, root)
    assert result.dtypes == [("loan_id", "bigint"), ("payment_activity_id", "bigint"), ("draw_activity_id", "bigint"), ("settled", "decimal(38,2)")]
    assert {tuple(r)[:3]: r["settled"] for r in result.collect()} == walk(rows)
