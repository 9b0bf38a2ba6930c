"""The keyed table: replacement by key, repeated merges, removed keys, unfinished merges and unreadable tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from drawline.streaming.sinks import REMOVED, VERSION, read_table, upsert_by_key


def _rows(df):
    return sorted(tuple(r) for r in df.select("k", "v").collect())


def _frame(spark, *rows):
    return spark.createDataFrame(list(rows), "k long, v string")


def _files(path):
    return {os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs}


def test_upsert_replaces_by_key_and_keeps_the_rest(spark, tmp_path):
    path = str(tmp_path / "table")
    upsert_by_key(_frame(spark, (1, "a"), (2, "b"), (3, "c")), path, ["k"])
    upsert_by_key(_frame(spark, (2, "B"), (4, "d")), path, ["k"])
    assert _rows(read_table(spark, path)) == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]


def test_repeating_a_merge_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "table")
    change = _frame(spark, (3, "x"), (30, "y"))
    upsert_by_key(_frame(spark, *[(k, f"v{k}") for k in range(20)]), path, ["k"])
    upsert_by_key(change, path, ["k"])
    once = _rows(read_table(spark, path))
    upsert_by_key(change, path, ["k"])
    assert _rows(read_table(spark, path)) == once
    assert len(once) == 21


def test_removed_keys_go_unless_the_batch_has_them(spark, tmp_path):
    path = str(tmp_path / "table")
    upsert_by_key(_frame(spark, (1, "a"), (2, "b"), (3, "c")), path, ["k"])
    upsert_by_key(_frame(spark, (1, "A")), path, ["k"], replaced=spark.createDataFrame([(1,), (2,)], "k long"))
    assert _rows(read_table(spark, path)) == [(1, "A"), (3, "c")]


def test_a_merge_that_failed_half_way_is_not_read_and_can_be_repeated(spark, tmp_path):
    path = str(tmp_path / "table")
    upsert_by_key(_frame(spark, (1, "a")), path, ["k"])
    # Rows whose version was never logged, as after a failure between the two writes.
    stray = _frame(spark, (1, "stray")).withColumn(REMOVED, F.lit(False)).withColumn(VERSION, F.lit(2**60))
    stray.write.mode("append").partitionBy(VERSION).parquet(path)
    assert _rows(read_table(spark, path)) == [(1, "a")]
    upsert_by_key(_frame(spark, (1, "again")), path, ["k"])
    assert _rows(read_table(spark, path)) == [(1, "again")]


def test_a_merge_writes_changed_rows_only(spark, tmp_path):
    path = str(tmp_path / "table")
    upsert_by_key(_frame(spark, *[(k, "a") for k in range(50)]), path, ["k"])
    before = _files(path)
    upsert_by_key(_frame(spark, (1, "z")), path, ["k"])
    assert before <= _files(path)
    versions = spark.read.parquet(path).groupBy(VERSION).count().orderBy(VERSION).collect()
    assert [r["count"] for r in versions] == [50, 1]


def test_an_unreadable_table_is_an_error(spark, tmp_path):
    path = str(tmp_path / "table")
    upsert_by_key(_frame(spark, (1, "a")), path, ["k"])
    for file in _files(f"{path}/_log"):
        with open(file, "wb") as f:
            f.write(b"damaged by the test")
    with pytest.raises(Exception, match="(?i)parquet|footer|checksum|file"):
        upsert_by_key(_frame(spark, (2, "b")), path, ["k"])


def test_a_missing_table_is_an_error_for_readers(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "none"))
