"""The skew-safe numbering equals row_number over a key window, also when one key holds most rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from drawline.operators.sequence import number_within_key, pair_with_next, running_totals


def test_numbering_matches_window_with_a_hot_key(spark):
    rng = random.Random(7)
    # Made-up rows: key 0 holds about two thirds of them, ids are shuffled.
    ids = list(range(5000))
    rng.shuffle(ids)
    rows = [(0 if rng.random() < 0.66 else rng.randint(1, 40), i) for i in ids]
    df = spark.createDataFrame(rows, "k long, id long")
    got = number_within_key(df, "k", ["id"], "n", partitions=7)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("id")))
    assert sorted(map(tuple, got.select("k", "id", "n").collect())) == sorted(map(tuple, want.collect()))


def test_running_totals_match_window_with_a_hot_key(spark):
    rng = random.Random(8)
    # Made-up amounts: key 0 holds about two thirds of them.
    rows = [(0 if rng.random() < 0.66 else rng.randint(1, 40), i, rng.randint(-50, 90), i % 2) for i in range(5000)]
    df = spark.createDataFrame(rows, "k long, id long, a long, b long")
    so_far = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumns({c: F.sum(c).over(so_far) for c in "ab"})
    got = running_totals(df, "k", ["id"], ["a", "b"], partitions=7)
    assert got.columns == df.columns
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_hot_key_is_split_across_partitions(spark):
    df = spark.createDataFrame([(0, i) for i in range(3000)] + [(1, 5)], "k long, id long")
    ranged = df.repartitionByRange(6, "k", "id").withColumn("p", F.spark_partition_id())
    spread = ranged.where("k = 0").select("p").distinct().count()
    assert spread > 1
    got = number_within_key(df, "k", ["id"], "n", partitions=6).where("k = 0").agg(F.min("n"), F.max("n")).first()
    assert tuple(got) == (1, 3000)


def test_pair_with_next_links_consecutive_numbers(spark):
    df = spark.createDataFrame([(1, 30, 1), (1, 10, 2), (1, 20, 3), (2, 5, 1)], "k long, id long, n int")
    got = sorted(map(tuple, pair_with_next(df, "k", "n", ["id"]).select("k", "n", "id", "next_id").collect()))
    assert got == [(1, 1, 30, 10), (1, 2, 10, 20), (1, 3, 20, None), (2, 1, 5, None)]
