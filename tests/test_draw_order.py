"""Numbering draws by funding date: undated draws last, ties by id, and the flag for a changed order."""

import datetime as dt

from drawline.operators.draws import draw_sequence_by_date
from drawline.sources.tables import SCHEMAS, LendingTables


def _tables(spark, draw_rows):
    loans = spark.createDataFrame([(1, 10, "L1", 6), (2, 20, "L2", 6), (3, 30, "L3", 6)], SCHEMAS["loans"])
    terms = spark.createDataFrame(
        [(1, None, "monthly"), (2, None, "weekly"), (3, None, "weekly")], SCHEMAS["loan_terms"]
    )
    requests = spark.createDataFrame(draw_rows, SCHEMAS["draw_requests"])
    return LendingTables(spark, None, loans=loans, loan_terms=terms, draw_requests=requests)


def test_date_order_with_ties_nulls_and_pending(spark):
    d = dt.date
    # Made-up draws: loan 1 has a later id funded earlier, a same-day tie, an undated and a pending draw;
    # loan 2 is already in date order; loan 3 has no draws.
    rows = [
        (101, 1, d(2024, 3, 1), None, False),
        (102, 1, d(2024, 1, 15), None, False),
        (103, 1, d(2024, 1, 15), None, False),
        (104, 1, None, None, False),
        (105, 1, d(2023, 1, 1), None, True),
        (106, 1, d(2023, 6, 1), None, None),
        (201, 2, d(2024, 1, 1), None, False),
        (202, 2, d(2024, 2, 1), None, False),
    ]
    got = {r["loan_id"]: r for r in draw_sequence_by_date(_tables(spark, rows)).collect()}
    assert [got[1][f"draw{k}"] for k in range(1, 7)] == [102, 103, 101, 104, None, None]
    assert [got[1][f"time_between_{k}_{k + 1}"] for k in range(1, 6)] == [0, 46, None, None, None]
    assert got[1]["order_changed"] is True
    assert [got[2][f"draw{k}"] for k in range(1, 3)] == [201, 202]
    assert got[2]["order_changed"] is False
    assert got[3]["draw1"] is None and got[3]["order_changed"] is False
