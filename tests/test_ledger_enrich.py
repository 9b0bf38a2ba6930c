"""The enriched ledger on hand-made rows: one entry that counts and one for each reason not to."""

import datetime as dt

from drawline.operators.ledger import ledger_enrich, sort_ledger
from drawline.sources.tables import SCHEMAS, LendingTables

DAY, LATER = dt.date(2024, 3, 1), dt.date(2024, 3, 5)
ROWS = {
    "loans": [(1, 10, "LOC-1", 6), (2, 20, "LOC-2", 3)],
    "accounts": [(1, "cash"), (2, "principal_current"), (3, "loss_reserve")],
    "entry_types": [(1, 2, 1), (2, 3, 2), (3, 2, 77)],
    "ledgers": [(1, "financial"), (2, "memo")],
    "activity_types": [(1, "draw")],
    "activities": [(5, 1, 1, DAY, LATER, None), (6, 2, 1, DAY, DAY, None), (7, 1, 9, DAY, DAY, None), (8, 1, 1, None, DAY, 5)],
    # Good, memo ledger, other product, unknown activity type, unknown account, unknown activity, unmapped account.
    "entries": [(1, 5, 1, 1, 100), (2, 5, 1, 2, 100), (3, 6, 1, 1, 100), (4, 7, 1, 1, 100), (5, 5, 3, 1, 100), (6, 99, 1, 1, 100), (7, 8, 2, 1, None)],
}


def test_hand_made_ledger(spark):
    t = LendingTables(spark, **{
        name: spark.createDataFrame([tuple(r) for r in rows], ", ".join(f"`{f.name}` {'int' if f.name == 'amount' else f.dataType.simpleString()}" for f in SCHEMAS[name]))
        for name, rows in ROWS.items()
    })
    found = [tuple(r) for r in sort_ledger(ledger_enrich(t)).collect()]
    loan = (1, 10, "LOC-1", 6)
    assert found == [
        (7, *loan, None, DAY, 8, 5, "draw", "loss_reserve", "principal_current", None, "AR", None),
        (1, *loan, DAY, LATER, 5, None, "draw", "principal_current", "cash", "AR", "Cash", 100),
    ]
