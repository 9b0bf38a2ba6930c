"""A six-loan lending fixture with hand-worked results (rows invented for the tests).

Loan 1: pending and NULL-pending requests, same-day draws, a back-dated payment, an unmapped account, a
reclassification and a reversal, a month-end anchor, a cutoff equal to as_of, a cured default and out-of-order
installment ids, and a memo-ledger entry. Loan 2: no draws, only a fee. Loan 3: another product. Loan 4: no terms.
Loan 5: seven draws with ids out of date order and no ledger. Loan 6: zero, then negative headroom.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from drawline.sources.tables import SCHEMAS, LendingTables

AS_OF = "2021-05-31"


def d(s):
    return None if s is None else dt.date.fromisoformat(s)


def m(s):
    return None if s is None else Decimal(s)


ROWS = {
    "loans": [(1, 101, "L-1", 6), (2, 102, "L-2", 6), (3, 103, "L-3", 5), (4, 104, "L-4", 6), (5, 105, "L-5", 6),
              (6, 101, "L-6", 6)],
    "loan_terms": [(1, m("1000.00"), "monthly"), (2, m("2000.00"), "weekly"), (3, m("3000.00"), "monthly"),
                   (5, m("5000.00"), "weekly"), (6, m("500.00"), "monthly")],
    "draw_requests": [
        (10, 1, d("2021-01-31"), m("400.00"), False), (11, 1, None, m("999.00"), True),
        (12, 1, d("2021-03-15"), m("350.00"), False), (13, 1, d("2021-03-20"), m("50.00"), None),
        (14, 1, d("2021-03-15"), m("70.00"), False), (30, 3, d("2021-01-05"), m("300.00"), False),
        (40, 4, d("2021-01-06"), m("200.00"), False), (50, 5, d("2021-01-10"), m("10.00"), False),
        (51, 5, d("2021-01-05"), m("20.00"), False), (52, 5, d("2021-01-20"), m("30.00"), False),
        (53, 5, d("2021-01-21"), m("40.00"), False), (54, 5, d("2021-01-23"), m("50.00"), False),
        (55, 5, d("2021-01-26"), m("60.00"), False), (56, 5, d("2021-01-30"), m("70.00"), False),
        (60, 6, d("2021-01-10"), m("500.00"), False), (61, 6, d("2021-02-10"), m("100.00"), False),
        (62, 6, d("2021-03-10"), m("50.00"), False),
    ],
    "installments": [
        (100, 1, d("2021-02-28"), False, None), (101, 1, d("2021-03-31"), True, False),
        (102, 1, d("2021-04-30"), False, True), (103, 1, d("2021-06-30"), True, True),
        (104, 1, d("2021-05-31"), True, False), (600, 6, d("2021-02-10"), False, False),
        (601, 6, d("2021-03-10"), True, False),
    ],
    "activities": [
        (1, 1, 1, d("2021-01-31"), d("2021-01-31"), None), (2, 1, 2, d("2021-02-28"), d("2021-02-28"), None),
        (3, 1, 1, d("2021-03-15"), d("2021-03-15"), None), (4, 1, 1, d("2021-03-15"), d("2021-03-15"), None),
        (5, 1, 3, d("2021-03-31"), d("2021-03-31"), None), (6, 1, 2, d("2021-04-10"), d("2021-04-10"), None),
        (7, 1, 4, d("2021-04-12"), d("2021-04-10"), 6), (8, 1, 3, d("2021-04-20"), d("2021-04-20"), None),
        (9, 1, 2, d("2021-04-30"), d("2021-04-25"), None), (10, 2, 5, d("2021-01-15"), d("2021-01-15"), None),
        (11, 3, 1, d("2021-01-05"), d("2021-01-05"), None), (12, 4, 1, d("2021-01-06"), d("2021-01-06"), None),
        (13, 6, 1, d("2021-01-10"), d("2021-01-10"), None), (14, 6, 1, d("2021-02-10"), d("2021-02-10"), None),
        (15, 6, 1, d("2021-03-10"), d("2021-03-10"), None),
    ],
    "entries": [
        (1, 1, 1, 1, m("400.00")), (2, 1, 1, 2, m("5000.00")), (3, 2, 2, 1, m("100.00")), (4, 2, 3, 1, m("20.00")),
        (5, 3, 1, 1, m("350.00")), (6, 4, 1, 1, m("70.00")), (7, 5, 4, 1, m("80.00")), (8, 6, 2, 1, m("60.00")),
        (9, 7, 1, 1, m("60.00")), (10, 8, 5, 1, m("30.00")), (11, 8, 7, 1, m("50.00")), (12, 9, 2, 1, m("40.00")),
        (13, 10, 6, 1, m("25.00")), (14, 11, 1, 1, m("300.00")), (15, 12, 1, 1, m("200.00")),
        (16, 13, 1, 1, m("500.00")), (17, 14, 1, 1, m("100.00")), (18, 15, 1, 1, m("50.00")),
    ],
    "activity_types": [(1, "draw"), (2, "payment"), (3, "delinquency"), (4, "reversal"), (5, "fee")],
    "entry_types": [(1, 2, 1), (2, 1, 2), (3, 1, 4), (4, 3, 2), (5, 5, 3), (6, 6, 7), (7, 8, 3)],
    "accounts": [(1, "cash"), (2, "principal_current"), (3, "principal_past_due"), (4, "interest_current"),
                 (5, "principal_written_off"), (6, "fee_current"), (7, "fee_revenue"), (8, "principal_called_due")],
    "ledgers": [(1, "financial"), (2, "memo")],
}


def golden_tables(spark) -> LendingTables:
    return LendingTables(**{name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in ROWS.items()})


EXPECTED_DRAW_SEQUENCE = [
    (1, 101, 10, 12, 14, None, None, None, 43, 0, None, None, None),
    (2, 102, None, None, None, None, None, None, None, None, None, None, None),
    (3, 103, 30, None, None, None, None, None, None, None, None, None, None),
    (5, 105, 50, 51, 52, 53, 54, 55, -5, 15, 1, 2, 3),
    (6, 101, 60, 61, 62, None, None, None, 31, 28, None, None, None),
]
EXPECTED_DRAW_AMOUNTS = [
    (1, m("1000.00"), m("400.00"), m("350.00"), m("70.00"), None, None, None),
    (2, m("2000.00"), None, None, None, None, None, None),
    (3, m("3000.00"), m("300.00"), None, None, None, None, None),
    (5, m("5000.00"), m("10.00"), m("20.00"), m("30.00"), m("40.00"), m("50.00"), m("60.00")),
    (6, m("500.00"), m("500.00"), m("100.00"), m("50.00"), None, None, None),
]
EXPECTED_PRINCIPAL_AT_DRAW = [
    (1, m("0.00"), m("300.00"), m("300.00"), m("0.00"), m("0.00"), m("0.00")),
    (2, m("0.00"), m("0.00"), m("0.00"), m("0.00"), m("0.00"), m("0.00")),
    (6, m("0.00"), m("500.00"), m("600.00"), m("0.00"), m("0.00"), m("0.00")),
]
EXPECTED_UTILIZATION = [
    (1, 0.4, 0.5, 0.1, None, None, None),
    (2, None, None, None, None, None, None),
    (6, 1.0, None, -0.5, None, None, None),
]
# First 15 columns; principal_after_5 to principal_after_30 are NULL in every row.
EXPECTED_SURVIVAL_HEAD = [
    (1, d("2021-04-30"), d("2021-05-31"), False, "monthly", d("2021-01-31"), d("2021-03-15"), d("2021-03-15"),
     None, None, None, m("400.00"), m("720.00"), m("690.00"), None),
    (2, None, None, None, "weekly", None, None, None, None, None, None, None, None, None, None),
    (6, None, d("2021-03-10"), None, "monthly", d("2021-01-10"), d("2021-02-10"), d("2021-03-10"), None, None, None,
     m("500.00"), m("600.00"), m("650.00"), m("650.00")),
]
