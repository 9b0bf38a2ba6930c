"""Shuffling a corpus into equal shards: a two-pass external shuffle.

The first pass scatters documents by a seeded hash into buckets small enough for a task's memory. The second loads
each bucket, shuffles it by Fisher-Yates and writes it. The buckets one after the other are the shuffled corpus, and
each shard is a range of it. So a bucket belongs to one shard or two, and a shard's files can be written from the buckets
as they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawline.session import cut_lineage

BUCKET_BYTES = 32 << 20  # text bytes of a bucket, on average
BROADCAST_BUCKETS = 1 << 20  # bases of so many buckets take 16 MB; those of more are joined by a shuffle


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 17, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` (doc_id, text and any others) with shard (0 to shards - 1) and slot, its place there from 0 without gaps.

    Shards differ by one document at most. The order depends on the rows and the seed only. Null ids, null or empty
    texts and repeated rows are rows like others. Columns of ``docs`` named shard or slot are replaced. An empty table
    gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    buckets = 1 + int(size) // bucket_bytes
    row = F.xxhash64(F.lit(seed), "doc_id", "text")
    scattered = docs.select(F.pmod(F.xxhash64(row), F.lit(buckets)).alias("bucket"), row.alias("row"), F.struct("*").alias("doc"))

    def shuffle(key: tuple, bucket: pa.Table) -> pa.Table:
        order = np.argsort(bucket["row"].to_numpy(), kind="stable")
        np.random.default_rng([seed, key[0].as_py()]).shuffle(order)  # numpy's shuffle is Fisher-Yates
        return bucket.select(["bucket", "doc"]).take(pa.array(order)).append_column("place", pa.array(np.arange(len(order))))

    schema = scattered.select("bucket", "doc", F.lit(0).cast("bigint").alias("place")).schema
    mixed = scattered.groupBy("bucket").applyInArrow(shuffle, schema)
    mixed = cut_lineage(mixed, docs.sparkSession, "shuffled")

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = mixed.groupBy("bucket").agg(F.count("*").alias("n"))
    bases = counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    fewer, longer = divmod(mixed.count(), shards)  # the first shards have one document more
    if buckets <= BROADCAST_BUCKETS:
        bases = F.broadcast(bases)
    at = F.col("base") + F.col("place")
    behind = at - longer * (fewer + 1)
    in_longer = (behind < 0) | F.lit(not fewer)
    shard = F.when(in_longer, F.floor(at / (fewer + 1))).otherwise(longer + F.floor(behind / max(fewer, 1)))
    slot = F.when(in_longer, at % (fewer + 1)).otherwise(behind % max(fewer, 1))
    return mixed.join(bases, "bucket").select(
        *[F.col("doc")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")],
        shard.cast("int").alias("shard"),
        slot.cast("bigint").alias("slot"),
    )
