"""Physical plans: no cartesian products, nested-loop joins or row-at-a-time Python UDFs; filters reach the scans.

Plans that matter for large tables are made with automatic broadcasts off, as no loan-level table is small there.
"""

import re

import pytest
from pyspark.sql import functions as F

from drawline.plans import jobs
from drawline.plans.incremental import activities_of
from drawline.sources.tables import load_lending_tables

PLAIN_JOBS = [
    "principal_at_draw", "principal_by_month", "headroom_at_draw", "utilization_all_draws", "overlimit_draws",
    "point_in_time_principal", "principal_running_balance", "portfolio_principal_by_month",
    "product_principal_by_month", "credit_line_usage_by_month", "borrower_exposure", "loan_snapshot_as_of",
    "payment_breakdown", "trial_balance_by_month", "account_balances_as_of", "draw_ledger_reconciliation",
    "activity_volume_by_month", "funded_draws", "next_funded_draw", "draw_gap_summary", "roll_rate_matrix",
    "installment_default_spells", "first_default", "loan_maturity", "reference_integrity_report",
    "survival_table_long", "kaplan_meier_default", "vintage_default_rates", "default_hazard_by_month",
    "average_daily_principal_by_month", "loan_npv", "delinquency_aging_by_month", "loss_given_default",
]


@pytest.fixture
def large(spark):
    """No automatic broadcasts."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield spark
    spark.conf.set(name, before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_cartesian_or_nested_loop_or_python_rows(spark, testdata, name):
    text = plan(getattr(jobs, name)(spark, f"{testdata}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in text, f"{name} plans {bad}"


def test_ledger_filter_reaches_the_scan(spark, testdata):
    text = plan(jobs.principal_at_draw(spark, f"{testdata}/sf0.001"))
    assert "EqualTo(ledger,financial)" in text
    assert "EqualTo(product_id,6)" in text


def test_first_six_draws_limit_before_the_shuffle(spark, testdata):
    text = plan(jobs.principal_at_draw(spark, f"{testdata}/sf0.001"))
    assert "WindowGroupLimit" in text


def joins(text: str) -> list[tuple[list[str], str, list[str]]]:
    """Each shuffled join of a plan as (operators above it, its line, operators below it)."""
    lines = [line for line in text.split("\n") if re.search(r"[A-Za-z]", line)]
    depth = [re.search(r"[A-Za-z*(]", line).start() for line in lines]
    found = []
    for i, line in enumerate(lines):
        if "SortMergeJoin" in line:
            above, level = [], depth[i]
            for j in range(i - 1, -1, -1):
                if depth[j] < level:
                    above.append(lines[j])
                    level = depth[j]
            end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            found.append((above, line, lines[i + 1 : end]))
    return found


@pytest.mark.parametrize("name", ["point_in_time_principal", "payment_breakdown", "loan_npv", "average_daily_principal_by_month", "loss_given_default"])
def test_entries_are_summed_before_they_meet_loans(large, testdata, name):
    found = joins(plan(getattr(jobs, name)(large, f"{testdata}/sf0.001")))
    with_loans = [below for _, _, below in found if any("loans.parquet" in line for line in below)]
    assert with_loans
    assert all(any("Aggregate" in line for line in below) for below in with_loans)


@pytest.mark.parametrize("name", ["headroom_at_draw", "utilization_all_draws", "overlimit_draws", "credit_line_usage_by_month"])
def test_the_ledger_is_read_once(large, testdata, name):
    text = plan(getattr(jobs, name)(large, f"{testdata}/sf0.001"))
    assert len(re.findall(r"FileScan parquet .*entries\.parquet", text)) == 1


def test_scans_read_only_needed_columns(spark, testdata):
    text = plan(jobs.draw_id_range(spark, f"{testdata}/sf0.001"))
    assert "ReadSchema: struct<draw_request_id:bigint,loan_id:bigint,pending:boolean>" in text


def test_a_merge_reads_only_the_activities_of_its_batch(spark, testdata):
    t = load_lending_tables(spark, f"{testdata}/sf0.001")
    batch = t.entries.orderBy("activity_id").limit(20)
    low, high = batch.agg(F.min("activity_id"), F.max("activity_id")).first()
    own = activities_of(t.activities, batch)
    assert f"PushedFilters: [IsNotNull(activity_id), GreaterThanOrEqual(activity_id,{low})" in plan(own)
    assert own.agg(F.max("activity_id")).first()[0] <= high
    assert own.join(batch, "activity_id").count() == t.activities.join(batch, "activity_id").count()
    assert activities_of(t.activities, batch.limit(0)).count() == 0
