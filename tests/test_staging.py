"""Staged tables serve later jobs, and a rerun into the same folder becomes the current one."""

import pytest

from drawline.plans import jobs
from drawline.sources.staging import current_run, run_folder, staged_table


def rows(df):
    return sorted(map(str, df.collect()))


def test_later_jobs_read_the_staged_ledger(spark, testdata, tmp_path):
    root, out, rest = f"{testdata}/odd", str(tmp_path / "report"), str(tmp_path / "rest")
    jobs.lending_report_run(spark, root, out=out)
    # A folder with installments only: whatever else a job needs must come from the staged tables.
    spark.read.parquet(f"{root}/installments.parquet").write.parquet(f"{rest}/installments.parquet")
    assert rows(jobs.draw_utilization(spark, rest, staged=out)) == rows(jobs.draw_utilization(spark, root))
    assert rows(jobs.survival_table(spark, rest, staged=out)) == rows(jobs.survival_table(spark, root))


def test_a_rerun_becomes_current_and_a_failed_run_does_not(spark, testdata, tmp_path):
    out = str(tmp_path / "sequence")
    first = rows(jobs.draw_sequence(spark, f"{testdata}/odd", out=out))
    before = current_run(spark, out)
    assert rows(jobs.draw_sequence(spark, f"{testdata}/odd", out=out)) == first
    after = current_run(spark, out)
    assert after != before
    with pytest.raises(ValueError), run_folder(spark, "sequence", out):
        raise ValueError
    assert current_run(spark, out) == after
    assert staged_table(spark, "all_draws", after).count() == len(first)
    assert staged_table(spark, "accounting_table", after) is None


def test_the_ledger_takes_the_staged_account_classes(spark, testdata, tmp_path):
    from drawline.plans.lending import LendingReport
    from drawline.sources.tables import load_lending_tables

    t = load_lending_tables(spark, f"{testdata}/odd")
    # Made-up classes, so that the ledger shows where it took them from.
    t.accounts.selectExpr("account_id", "account", "'made up' as account_type").write.parquet(str(tmp_path / "account_flags"))
    enriched = LendingReport(t, earlier=str(tmp_path)).enriched
    assert {r[0] for r in enriched.select("debit_account_type").distinct().collect()} == {"made up"}
