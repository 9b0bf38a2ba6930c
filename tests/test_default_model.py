"""The default model against a plain Newton fit, its scores against the survival formula, and its back-test."""

import datetime as dt
import math

import numpy as np
import pytest

from drawline.operators import default_model
from drawline.plans import jobs

AS_OF = "2025-01-01"


def add_month(day):
    first = (day.replace(day=1) + dt.timedelta(32)).replace(day=1)
    return min(first.replace(day=1) + dt.timedelta(day.day - 1), (first + dt.timedelta(32)).replace(day=1) - dt.timedelta(1))


def plain_histories(rows, as_of):
    """(loan, covariates, days, defaulted) by the rules, one loan at a time."""
    day, out = dt.date.fromisoformat(as_of), []
    for r in rows:
        start = r["funding1"] and add_month(r["funding1"])
        if start is None or start >= day or (r["default_date"] and r["default_date"] <= start):
            continue
        event = r["default_date"] is not None and r["default_date"] < day
        word = (r["repayment_frequency"] or "").strip().lower()
        draws = sum(r[f"funding{k}"] is not None and r[f"funding{k}"] < start for k in range(2, 7))
        x = [word == "weekly", word == "biweekly", draws, math.log1p(max(0.0, float(r["principal_after_1"] or 0))), 1]
        out.append((r["loan_id"], x, ((r["default_date"] if event else day) - start).days, event))
    return out


def newton_fit(histories):
    """Maximum likelihood by Newton steps on coefficients / scale and 1 / scale, in which it has one peak."""
    x, t, event = (np.array([h[i] for h in histories], float) for i in (1, 2, 3))
    z = np.column_stack([-x, np.log(t)])
    theta = np.zeros(z.shape[1])
    theta[-2:] = math.log(t.sum() / event.sum()), 1
    likelihood = lambda p: (event * (z @ p + math.log(p[-1])) - np.exp(z @ p)).sum() if p[-1] > 0 else -math.inf
    for _ in range(200):
        e = np.exp(z @ theta)
        slope = z.T @ (event - e)
        slope[-1] += event.sum() / theta[-1]
        bend = (z * e[:, None]).T @ z
        bend[-1, -1] += event.sum() / theta[-1] ** 2
        step = np.linalg.lstsq(bend, slope, rcond=None)[0]
        while likelihood(theta + step) < likelihood(theta) - 1e-9:
            step /= 2
        theta += step
    return theta[:-1] / theta[-1], 1 / theta[-1]


def chance(h, beta, scale):
    hazard = lambda t: (t / math.exp(np.dot(h[1], beta))) ** (1 / scale)
    return 1 - math.exp(hazard(h[2]) - hazard(h[2] + 365))


@pytest.fixture(scope="module")
def survival(spark, testdata):
    return [r.asDict() for r in jobs.survival_table(spark, f"{testdata}/sf0.01").collect()]


def test_fit_and_scores_match_a_plain_fit(spark, testdata, survival):
    histories = plain_histories(survival, AS_OF)
    beta, scale = newton_fit(histories)
    found = {r["term"]: r["factor"] for r in jobs.survival_regression_fit(spark, f"{testdata}/sf0.01").collect()}
    expected = dict(zip([*default_model.COVARIATES, "intercept", "log_scale"], [*np.exp(beta), scale]))
    assert found == pytest.approx(expected, rel=0.005)
    scores = {r["loan_id"]: r for r in jobs.default_probability_next_year(spark, f"{testdata}/sf0.01").collect()}
    censored = [h for h in histories if not h[3]]
    assert {h[0]: h[2] for h in censored} == {i: r["days_survived"] for i, r in scores.items()}
    assert all(scores[h[0]]["default_probability"] == pytest.approx(chance(h, beta, scale), rel=0.01) for h in censored)


def test_backtest_counts_pairs(spark, testdata, survival):
    found = {str(r["as_of"]): r for r in jobs.default_model_backtest(spark, f"{testdata}/sf0.01").collect()}
    assert sorted(found) == ["2023-01-01", "2024-01-01"]
    defaults = {r["loan_id"]: r["default_date"] for r in survival}
    for date, row in found.items():
        histories = plain_histories(survival, date)
        beta, scale = newton_fit(histories)
        scored = [(chance(h, beta, scale), h[0]) for h in histories if not h[3]]
        limit = dt.date.fromisoformat(date) + dt.timedelta(365)
        came = [p for p, i in scored if defaults[i] and defaults[i] < limit]
        others = [p for p, i in scored if not (defaults[i] and defaults[i] < limit)]
        higher = sum((a > b) + (a == b) / 2 for a in came for b in others) / (len(came) * len(others))
        assert (row["loans"], row["actual_defaults"]) == (len(scored), len(came))
        assert row["expected_defaults"] == pytest.approx(sum(p for p, _ in scored), rel=0.01)
        assert row["concordance"] == pytest.approx(higher, abs=0.01)


def test_concordance_with_ties_and_without_pairs(spark):
    # Made-up scores, many of them equal.
    rng = np.random.default_rng(1)
    rows = [(float(s), bool(e)) for s, e in zip(rng.integers(0, 30, 500) / 30, rng.random(500) < 0.2)]
    frame = spark.createDataFrame(rows, "s double, e boolean")
    events, others = ([s for s, e in rows if e == kind] for kind in (True, False))
    want = sum((a > b) + (a == b) / 2 for a in events for b in others) / (len(events) * len(others))
    assert default_model.concordance(frame, "s", "e").first()[0] == pytest.approx(want)
    assert default_model.concordance(frame.where("e"), "s", "e").first()[0] is None


def test_no_model_without_defaults(spark):
    names = ", ".join(f"funding{k} date" for k in range(1, 7))
    schema = f"loan_id long, {names}, default_date date, repayment_frequency string, principal_after_1 double"
    frame = spark.createDataFrame([(1, dt.date(2020, 1, 31), None, None, None, None, None, None, None, -5.0)], schema)
    assert default_model.survival_regression_fit(frame, AS_OF).collect() == []
    assert list(map(tuple, default_model.default_probability_next_year(frame, AS_OF).collect())) == [(1, 1768, None)]
