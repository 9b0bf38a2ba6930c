"""Streamed sums: late files count, and a batch that runs again after a failure counts once."""

from __future__ import annotations

import os

from drawline.operators.ledger import daily_principal_deltas
from drawline.sources.tables import load_lending_tables
from drawline.streaming.jobs import current_totals, daily_principal_delta_stream


def test_a_batch_that_runs_again_counts_once(spark, testdata, tmp_path):
    t = load_lending_tables(spark, f"{testdata}/sf0.001")
    source, output, checkpoint = (str(tmp_path / name) for name in ("source", "output", "checkpoint"))
    keys = ["loan_id", "accounting_date"]

    def totals():
        daily_principal_delta_stream(spark, t, source, output, checkpoint).awaitTermination()
        return sorted(map(tuple, current_totals(spark, output, keys).collect()))

    t.entries.where("entry_id % 3 = 0").coalesce(1).write.parquet(source)
    totals()
    t.entries.where("entry_id % 3 != 0").coalesce(1).write.mode("append").parquet(source)
    daily = daily_principal_deltas(t).where("accounting_date is not null").select(*keys, "delta")
    want = sorted(map(tuple, daily.collect()))
    assert totals() == want
    # As after a failure between storing the sums and noting that the batch is done.
    os.remove(f"{checkpoint}/commits/1")
    os.remove(f"{checkpoint}/commits/.1.crc")
    versions = len(os.listdir(output))
    assert totals() == want
    assert len(os.listdir(output)) == versions + 1
