"""Documents packed into training sequences of a fixed length, with as few sequences as possible.

Best-fit packing in a hierarchy: the pieces of all documents are dealt to groups at random, and each group packs its
own, the longest first, each into the fullest sequence that still has room. Nearly full sequences are done. The others
go on as single items: groups are merged, a few at a time, and pack what they were given in the same way, until one
group is left.

Best fit leaves each group at most one sequence that is no more than half full, and only such ones can still be joined
to others. So a group has to hand on no more of its sequences than merges can follow: the emptiest, a few for each level
that is left. That keeps the upper levels small however many documents there are.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawline.llm.scratch import Scratch
from drawline.llm.token_files import encoder
from drawline.session import cut_lineage

GROUP = 50_000  # pieces that a group packs at first, about
MERGED = 32  # groups that are merged into one
NEARLY_FULL = 0.99
MEMBERS = "array<struct<bin bigint, length bigint>>"


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items, the longest first, each into the fullest bin that has room for it.

    Returns each item's bin and its offset there, and the fill of each bin.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    fill: list[int] = []
    room: list[tuple[int, int]] = []  # (room left, bin) of bins that aren't full, ascending
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, own = room.pop(at)
        else:
            left, own = capacity, len(fill)
            fill.append(0)
        bins[i], offsets[i] = own, fill[own]
        fill[own] += size
        if left > size:
            insort(room, (left - size, own))
    return bins, offsets, np.array(fill, np.int64)


def handed_on(fill: np.ndarray, capacity: int, levels: int) -> np.ndarray:
    """Marks the bins that go on to the next of the ``levels`` left: the emptiest of those that aren't nearly full."""
    marks = np.zeros(len(fill), bool)
    marks[np.argsort(fill, kind="stable")[: MERGED * levels]] = True
    return marks & (fill < NEARLY_FULL * capacity) & (levels > 0)


def pack(items: DataFrame, length: str, capacity: int, group_size: int = GROUP) -> DataFrame:
    """Add the columns ``sequence_id`` and ``offset``: where each item lies in a sequence of at most ``capacity``.

    ``length`` names a column of whole numbers from 1 to capacity; an item of another length, or null, is an error. Items
    in a sequence follow each other without gaps. Numbers of sequences are distinct but not gapless. Columns that are
    named like the new ones are replaced. An empty table gives an empty one.
    """
    spark, scratch = items.sparkSession, Scratch(items.sparkSession)
    checked = F.when(F.col(length).between(1, capacity), F.col(length)).otherwise(F.raise_error(F.lit("item without a place in a sequence")))
    # A number of its own for each row deals equal rows to groups at random too.
    rows = items.select(F.struct("*").alias("row"), checked.cast("bigint").alias("length"), F.monotonically_increasing_id().alias("id"))
    rows = scratch.keep(rows, "items")
    groups = max(1, math.ceil(rows.count() / group_size))
    levels = math.ceil(math.log(groups, MERGED) - 1e-9)

    def first(pdf: pd.DataFrame) -> pd.DataFrame:
        bins, offsets, fill = best_fit(pdf["length"].to_numpy(), capacity)
        base = int(pdf["group"].iloc[0]) << 32
        left = np.where(handed_on(fill, capacity, levels), fill, 0)
        return pd.DataFrame({"id": pdf["id"], "bin": base + bins, "offset": offsets, "left": left[bins]})

    grouped = rows.select("id", "length", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"))
    placed = scratch.keep(grouped.groupBy("group").applyInPandas(first, "id bigint, bin bigint, offset bigint, left bigint"), "places")
    moved = _merged(placed.where("left > 0").select("bin", "left").distinct(), capacity, levels, scratch)
    if moved is not None:
        placed = placed.join(moved, "bin", "left")
        placed = placed.withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0))).withColumn("bin", F.coalesce("sequence", "bin"))
    found = rows.select("id", "row").join(placed.select("id", "bin", "offset"), "id")
    kept = [F.col("row")[c].alias(c) for c in items.columns if c not in ("sequence_id", "offset")]
    result = cut_lineage(found.select(*kept, F.col("bin").alias("sequence_id"), "offset"), spark, "packed")
    scratch.remove()
    return result


def _merged(open_bins: DataFrame, capacity: int, levels: int, scratch: Scratch) -> DataFrame | None:
    """Pack the bins (bin, left) that the first groups handed on; returns (bin, sequence, shift) for each of them."""
    one = F.array(F.struct("bin", F.col("left").alias("length")))
    items = open_bins.select(F.shiftright("bin", 32).alias("group"), F.col("left").alias("length"), one.alias("members"))
    done = []
    for level in range(levels):
        after = levels - level - 1

        def merge(pdf: pd.DataFrame) -> pd.DataFrame:
            bins, _, fill = best_fit(pdf["length"].to_numpy(), capacity)
            on = handed_on(fill, capacity, after)
            members = pdf.assign(bin=bins).groupby("bin")["members"].agg(lambda lists: [m for one in lists for m in one])
            return pd.DataFrame({"group": pdf["group"].iloc[0], "length": fill, "members": members.to_numpy(), "on": on})

        items = items.withColumn("group", F.floor(F.col("group") / MERGED))
        packed = items.groupBy("group").applyInPandas(merge, f"group bigint, length bigint, members {MEMBERS}, on boolean")
        packed = scratch.keep(packed, f"level-{level}")
        done.append(packed.where("not on"))
        items = packed.where("on").drop("on")
    if not done:
        return None
    whole = done[0]
    for more in done[1:]:
        whole = whole.unionByName(more)
    # A sequence is named after its first member; the others move behind those before them.
    each = whole.select(F.col("members")[0]["bin"].alias("sequence"), "members", F.posexplode("members").alias("i", "own"))
    before = F.aggregate(F.slice("members", F.lit(1), F.col("i")), F.lit(0).cast("bigint"), lambda total, m: total + m["length"])
    return each.select("own.bin", "sequence", before.alias("shift"))


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end: int = 0) -> DataFrame:
    """The token ids of ``docs`` (doc_id, text) in pieces of at most ``capacity``.

    A document's ids are those of its text, then ``end``; a null text is an empty one. Only documents with more than
    ``capacity`` ids are cut: into full pieces, and a first one with the ids that are over. Returns (doc_id, piece, start,
    length, ids_crc32): start counts the ids of the document before the piece, and ids_crc32 is taken over the piece's
    ids as 32-bit little-endian integers. With these, the ids can be found in the files that ``token_files`` writes.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            first = 0
            for ids, counts in own.encode(batch.column("text")):
                ends = np.cumsum(counts)
                ids = np.insert(ids.astype("<u4"), ends, end)
                counts = counts + 1
                number = -(-counts // capacity)
                doc = np.repeat(np.arange(len(counts)), number)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
                over = counts - (number - 1) * capacity  # ids of the first piece
                start = np.where(piece == 0, 0, over[doc] + (piece - 1) * capacity)
                length = np.where(piece == 0, over[doc], capacity)
                begin = (np.cumsum(counts) - counts)[doc] + start
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(first + doc)), pa.array(piece, pa.int32()), *map(pa.array, (start, length, sums))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )
                first += len(counts)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {doc_id}, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """The pieces of ``docs``, each with its place in a sequence: see ``pieces`` and ``pack``."""
    return pack(pieces(docs, tokenizer, capacity, end), "length", capacity)
