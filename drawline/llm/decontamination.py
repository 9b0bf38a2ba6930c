"""Benchmark passages in a corpus: a prefix-filtered containment join.

An item's windows are its runs of ten words. A window occurs in a document only if all its three-word shingles do, so
it is enough to look for one: the shingle that is rarest in the corpus. Where a document has that shingle, its offset
in the window fixes where the window would begin; that place must lie within the document, and then all words are
compared. The benchmark's index is broadcast in blocks of bounded size; every block meets the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawline.llm.rows import unwrapped, wrapped
from drawline.llm.words import LETTERS_DIGITS, windows, word_hashes

WINDOW = 10
SHINGLE = 3
BLOCK_BYTES = 16 << 20  # benchmark text behind one broadcast index
_SIEVE_BITS = 22


class Shingles:
    """A fixed set of shingle hashes that finds its members in long arrays."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        self.sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self.sieve[self.values >> np.uint64(64 - _SIEVE_BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold a member, and which member."""
        places = np.flatnonzero(self.sieve[hashes >> np.uint64(64 - _SIEVE_BITS)])
        which = np.minimum(np.searchsorted(self.values, hashes[places]), max(len(self.values) - 1, 0))
        held = self.values[which] == hashes[places] if len(self.values) else np.zeros(0, bool)
        return places[held], which[held]


def item_windows(items: pa.Table, window: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By number of words: the windows as rows of word hashes, and each one's index in ``items``."""
    rows: dict[int, list] = {}
    for first, hashes, bounds in word_hashes(items["text"].combine_chunks(), LETTERS_DIGITS):
        for item, (i, j) in enumerate(zip(bounds[:-1], bounds[1:]), first):
            if i < j:
                runs = np.lib.stride_tricks.sliding_window_view(hashes[i:j], min(window, j - i))
                rows.setdefault(runs.shape[1], []).append((runs, np.full(len(runs), item)))
    return {n: tuple(map(np.concatenate, zip(*found))) for n, found in rows.items()}


def _counted(docs: DataFrame, shingles: dict[int, Shingles]) -> dict[int, np.ndarray]:
    """How often the corpus has each shingle of the benchmark: one number per shingle comes to the driver."""
    shared = docs.sparkSession.sparkContext.broadcast(shingles)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {n: np.zeros(len(own.values), np.int64) for n, own in shared.value.items()}
        for batch in batches:
            for _, hashes, _ in word_hashes(batch.column("text"), LETTERS_DIGITS):
                for n, own in shared.value.items():
                    if len(hashes) >= n:
                        totals[n] += np.bincount(own.find(windows(hashes, n))[1], minlength=len(own.values))
        for n, total in totals.items():
            which = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(which), n)), pa.array(which), pa.array(total[which])], ["n", "which", "total"])

    found = docs.select("text").mapInArrow(count, "n bigint, which bigint, total bigint")
    counts = {n: np.zeros(len(own.values), np.int64) for n, own in shingles.items()}
    for row in found.groupBy("n", "which").agg(F.sum("total").alias("total")).toLocalIterator():
        counts[row["n"]][row["which"]] = row["total"]
    return counts


def _index(docs: DataFrame, items: pa.Table, window: int) -> list[tuple]:
    """For each window length: rarest shingles, the windows of each, where it stands in them, all words, items."""
    by_length = item_windows(items, window)
    parts: dict[int, list] = {}
    for words, (runs, _) in by_length.items():
        n = min(SHINGLE, words)
        parts.setdefault(n, []).extend(windows(runs[:, i : i + n].T, n)[0] for i in range(words - n + 1))
    shingles = {n: Shingles(np.concatenate(found)) for n, found in parts.items()}
    counts = _counted(docs, shingles) if shingles else {}
    index = []
    for words, (runs, item) in by_length.items():
        n = min(SHINGLE, words)
        which = np.stack([np.searchsorted(shingles[n].values, windows(runs[:, i : i + n].T, n)[0]) for i in range(words - n + 1)])
        offset = np.argmin(counts[n][which], axis=0)
        rarest = shingles[n].values[which[offset, np.arange(len(runs))]]
        order = np.argsort(rarest, kind="stable")
        anchors = Shingles(rarest)
        index.append((n, anchors, np.searchsorted(rarest[order], anchors.values), np.searchsorted(rarest[order], anchors.values, "right"), offset[order], runs[order], item[order]))
    return index


def _occurrences(hashes: np.ndarray, bounds: np.ndarray, index: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where windows begin and end in a block of documents, and the items they come from."""
    found = [(np.zeros(0, np.int64),) * 3]
    for n, anchors, first, last, offset, runs, item in index:
        if len(hashes) < n:
            continue
        places, which = anchors.find(windows(hashes, n))
        each = last[which] - first[which]
        places = np.repeat(places, each)
        entry = np.arange(len(places)) - np.repeat(np.cumsum(each) - each, each) + np.repeat(first[which], each)
        start, words = places - offset[entry], runs.shape[1]
        doc = np.searchsorted(bounds, places, "right") - 1
        fits = (start >= bounds[doc]) & (start + words <= bounds[doc + 1])
        start, entry = start[fits], entry[fits]
        same = np.ones(len(start), bool)
        for i in range(words):
            same[same] = hashes[start[same] + i] == runs[entry[same], i]
        found.append((start[same], start[same] + words, item[entry[same]]))
    return tuple(map(np.concatenate, zip(*found)))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row (row, doc_id, n_words, n_hit, items) per row of ``docs`` (doc_id, text).

    Words are runs of lower-cased ASCII letters, digits and non-ASCII characters. n_hit counts the document's words
    that lie within any occurrence of a window of ``benchmark`` (item_id, text), items lists the item_ids, as sorted
    strings. An item with fewer words than a window is one window, an item without words none. Null texts have no
    words. Items without an id count as one item named by an empty string. Rows alike in doc_id and text give rows
    alike. An empty benchmark hits nothing; an empty corpus gives an empty result.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + int(size) // block_bytes
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")

    def hits(block: pa.Table) -> DataFrame:
        names = np.array(block["item_id"].to_pylist(), object)
        shared = spark.sparkContext.broadcast((_index(docs, block, window), names))

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, names = shared.value
            for batch in batches:
                counts, spans, found = [], [], []
                for _, hashes, bounds in word_hashes(batch.column("text"), LETTERS_DIGITS):
                    start, end, item = _occurrences(hashes, bounds, index)
                    order = np.argsort(start, kind="stable")
                    cuts = np.searchsorted(start[order], bounds)
                    for k in range(len(bounds) - 1):
                        own = order[cuts[k] : cuts[k + 1]]
                        counts.append(bounds[k + 1] - bounds[k])
                        spans.append([{"start": int(a), "end": int(b)} for a, b in zip(start[own] - bounds[k], end[own] - bounds[k])])
                        found.append(sorted(set(names[item[own]])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("doc_id"), pa.array(counts, pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(found, pa.list_(pa.string()))],
                    ["row", "doc_id", "n_words", "spans", "items"],
                )

        return texts.mapInArrow(work, f"row bigint, doc_id {kind}, n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>")

    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = hits(items.where(block == 0).toArrow())
    for k in range(1, blocks):
        found = found.union(hits(items.where(block == k).toArrow()))
    if blocks > 1:
        # Rows alike in id and text are counted once per block each, and given back as often.
        found = found.groupBy("row", "doc_id", "n_words").agg(
            F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"), (F.count("*") / blocks).cast("int").alias("copies")
        ).withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
    zero = F.struct(F.lit(0).cast("bigint").alias("upto"), F.lit(0).cast("bigint").alias("n"))
    covered = F.aggregate(
        F.array_sort("spans"), zero,
        lambda a, s: F.struct(F.greatest(a["upto"], s["end"]).alias("upto"), (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["upto"], s["start"]))).alias("n")),
        lambda a: a["n"],
    )
    return found.select("row", "doc_id", "n_words", covered.alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **how) -> DataFrame:
    """The documents that hold no window of the benchmark, all columns kept.

    Documents without words, or without text, stay, and so do all documents if the benchmark is empty. Repeated rows stay
    or go together. An empty table gives an empty one.
    """
    dirty = benchmark_hits(docs, benchmark, **how).where("n_hit > 0").select("row").distinct()
    return unwrapped(wrapped(docs).join(dirty, "row", "left_anti"), docs)
