"""The provision against its parts, the draw forecast against a plain fit, and past survival inputs without the ledger."""

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pytest

from drawline.operators import losses
from drawline.plans import jobs
from tests.compare import duckdb_result
from tests.golden import d, m

AS_OF = "2025-01-01"


def test_provision_follows_from_its_parts(spark, testdata):
    root = f"{testdata}/sf0.01"
    owed = {r["loan_id"]: r["principal"] for r in jobs.point_in_time_principal(spark, root, AS_OF).collect()}
    failing = {r["loan_id"] for r in jobs.loan_snapshot_as_of(spark, root, AS_OF).where("in_default").collect()}
    scores = {r["loan_id"]: r["default_probability"] for r in jobs.default_probability_next_year(spark, root, AS_OF).collect()}
    lost = jobs.loss_given_default(spark, root, AS_OF).collect()
    rate = float(sum(r["loss"] for r in lost)) / float(sum(r["exposure"] for r in lost))
    mean = sum(scores.values()) / len(scores)
    found = jobs.expected_credit_loss(spark, root, AS_OF).collect()
    assert {r["loan_id"] for r in found} == {i for i, p in owed.items() if p > 0}
    assert {r["basis"] for r in found} == {"in default", "scored", "average"}
    for r in found:
        i = r["loan_id"]
        basis, chance = ("in default", 1) if i in failing else ("scored", scores[i]) if i in scores else ("average", mean)
        assert (r["exposure"], r["basis"]) == (owed[i], basis)
        assert r["probability"] == pytest.approx(chance) and r["loss_rate"] == pytest.approx(rate)
        assert r["expected_loss"] == pytest.approx(float(owed[i]) * chance * rate)


def test_provision_without_experience(spark):
    owed = spark.createDataFrame([(1, m("10.00")), (2, m("5.00")), (3, m("0.00"))], "loan_id long, principal decimal(38,2)")
    state = spark.createDataFrame([(1, True), (2, None)], "loan_id long, in_default boolean")
    scores = spark.createDataFrame([], "loan_id long, default_probability double")
    lost = spark.createDataFrame([], "loss decimal(38,2), exposure decimal(38,2)")
    found = losses.expected_credit_loss(owed, state, scores, lost).collect()
    assert sorted(map(tuple, found)) == [(1, m("10.00"), "in default", 1.0, None, None), (2, m("5.00"), "average", None, None, None)]


def test_a_line_grows_older_between_installments(spark):
    # Made-up loan: owes 100 from January on, defaults on 15 January, is current again on 10 June, repays in July.
    daily = spark.createDataFrame([(1, d("2020-01-05"), m("100.00")), (1, d("2020-07-03"), m("-100.00"))], "loan_id long, accounting_date date, delta decimal(38,2)")
    due = [(1, "2020-01-15", True), (2, "2020-01-20", True), (3, "2020-06-10", False), (4, "2020-06-10", None)]
    schedule = spark.createDataFrame([(i, 1, d(day), flag) for i, day, flag in due], "installment_id long, loan_id long, installment_due_date date, current_default boolean")
    found = losses.delinquency_aging_by_month(daily, schedule, "2020-01-01", "2020-12-01").orderBy("month_start").collect()
    assert [(r["month_start"].month, r["bucket"], r["loans"], r["principal"], r["share"]) for r in found] == [
        (month, bucket, 1, m("100.00"), 1.0)
        for month, bucket in [(2, "1-30"), (3, "31-60"), (4, "61-90"), (5, "over 90"), (6, "over 90"), (7, "current")]
    ]


def months_before(day, n):
    number = day.year * 12 + day.month - 1 - n
    return dt.date(number // 12, number % 12 + 1, 1)


def plain_records(root, principal):
    """(loan, month, covariates, draws in the month) one line and month at a time."""
    _, rows = duckdb_result(root, """
        select loan_id, original_credit_limit, funding_date from (select distinct * from loan_terms) join loans using (loan_id)
        join draw_requests using (loan_id) where product_id = 6 and original_credit_limit > 0 and not pending and funding_date < date '2025-01-01'""")
    lines = defaultdict(list)
    for loan, limit, date in rows:
        lines[loan, limit].append(date)
    out = []
    for (loan, limit), dates in lines.items():
        month = months_before(min(dates), -1)
        while month <= dt.date(2025, 1, 1):
            recent = sum(months_before(month, 3) <= x < month for x in dates)
            free = min(1, max(0, 1 - float(principal.get((loan, month), 0)) / float(limit)))
            drawn = sum(month <= x < months_before(month, -1) for x in dates)
            out.append((loan, month, [math.log1p(recent), math.log((month - min(dates)).days), free, 1], drawn))
            month = months_before(month, -1)
    return out


def test_forecast_matches_a_plain_fit(spark, testdata):
    root = f"{testdata}/sf0.001"
    principal = {(r["loan_id"], months_before(r["month"], -1)): r["closing_principal"] for r in jobs.loan_statements_by_month(spark, root).collect()}
    records = plain_records(root, principal)
    past = [r for r in records if r[1] < dt.date(2025, 1, 1)]
    x, y = np.array([r[2] for r in past]), np.array([r[3] for r in past])
    beta = np.array([0, 0, 0, math.log(y.mean())])
    for _ in range(50):
        mean = np.exp(x @ beta)
        beta = beta + np.linalg.solve((x * mean[:, None]).T @ x, x.T @ (y - mean))
    expected = {r[0]: math.exp(np.dot(r[2], beta)) for r in records if r[1] == dt.date(2025, 1, 1)}
    found = {r["loan_id"]: r for r in jobs.draw_funding_forecast(spark, root).collect()}
    assert {i: r["expected_draws"] for i, r in found.items()} == pytest.approx(expected, rel=1e-4)
    _, means = duckdb_result(root, "select loan_id, avg(amount) from draw_requests where not pending and funding_date < date '2025-01-01' group by 1")
    means = dict(means)
    for i, r in found.items():
        assert r["mean_amount"] == (None if means[i] is None else pytest.approx(means[i]))
        assert r["expected_cash"] == (None if means[i] is None else pytest.approx(means[i] * r["expected_draws"]))


def test_backfill_needs_no_ledger_if_staged(spark, testdata, tmp_path):
    root, out = f"{testdata}/sf0.001", str(tmp_path / "report")
    jobs.ledger_enrich(spark, root, out=out)
    for name in ("loans", "loan_terms", "draw_requests", "installments"):
        os.symlink(f"{root}/{name}.parquet", tmp_path / f"{name}.parquet")
    found = jobs.survival_backfill(spark, str(tmp_path), staged=out)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, jobs.survival_backfill(spark, root).collect()), key=str)
