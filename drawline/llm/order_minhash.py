"""Order MinHash fingerprints: likeness of documents that drops with edits and with moved text.

Every 8-byte run of a text, numbered by how often it occurred before, is hashed once. The hash picks one of 32 slots.
Each slot keeps the runs with its two smallest hashes, puts them back in text order and hashes the pair. Two texts
agree in a slot if they share both runs in the same order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawline.llm.words import mix
from drawline.session import cut_lineage

SLOT_BITS = 5
SLOTS = 1 << SLOT_BITS
_PLACE_BITS = 24
_LOW = np.uint64((1 << _PLACE_BITS) - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _numbered_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each 8-byte run with its occurrence number, and the runs' places."""
    runs = data.astype(np.uint64)
    for step in (1, 2, 4):
        runs = (runs[:-step] << np.uint64(8 * step)) | runs[step:]
    runs = (runs * _ODD) >> np.uint64(_PLACE_BITS)
    if len(runs) <= 1 << _PLACE_BITS:
        packed = np.sort((runs << np.uint64(_PLACE_BITS)) | np.arange(len(runs), dtype=np.uint64))
        runs, places = packed >> np.uint64(_PLACE_BITS), packed & _LOW
    else:
        places = np.argsort(runs, kind="stable").astype(np.uint64)
        runs = runs[places]
    count = np.arange(len(runs))
    first = np.where(np.concatenate(([True], runs[1:] != runs[:-1])), count, 0)
    return mix(runs * _ODD + (count - np.maximum.accumulate(first)).astype(np.uint64)), places


def fingerprint(text: str) -> np.ndarray:
    """32 slot values; 0 marks a slot without runs. An empty text has only such slots."""
    data = np.frombuffer(text.encode(), np.uint8)
    if not len(data):
        return np.zeros(SLOTS, np.uint32)
    hashes, places = _numbered_runs(np.concatenate((data, np.zeros(max(0, 8 - len(data)), np.uint8))))
    near = (hashes << np.uint64(SLOT_BITS)) < np.uint64(min(1.0, 16 * SLOTS / len(hashes)) * (2**64 - 2**11))
    chosen = np.flatnonzero(near) if len(hashes) > 16 * SLOTS else np.arange(len(hashes))
    slots = hashes[chosen] >> np.uint64(64 - SLOT_BITS)
    if len(chosen) < len(hashes) and np.bincount(slots.astype(np.int64), minlength=SLOTS).min() < 2:
        chosen = np.arange(len(hashes))
    order = chosen[np.argsort(hashes[chosen])]
    hashes, places = hashes[order], places[order]
    cuts = np.searchsorted(hashes >> np.uint64(64 - SLOT_BITS), np.arange(SLOTS + 1, dtype=np.uint64))
    size, one = np.diff(cuts), np.minimum(cuts[:-1], len(hashes) - 1)
    two = np.where(size > 1, np.minimum(one + 1, len(hashes) - 1), one)
    early, late = np.where(places[one] <= places[two], (one, two), (two, one))
    pair = mix(hashes[early] * _ODD + hashes[late]) >> np.uint64(32)
    return np.where(size > 0, pair | np.uint64(1), 0).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of slots in which two fingerprints agree, of those that either fills; 1 for two empty texts."""
    filled = (a > 0) | (b > 0)
    return float(np.count_nonzero((a == b) & filled) / np.count_nonzero(filled)) if filled.any() else 1.0


def spliced(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


def _compared(text: str, own: np.ndarray, following: str, after: np.ndarray) -> tuple:
    edited = spliced(text, following)
    other = fingerprint(edited)
    digest = hashlib.sha256(edited.encode()).digest()
    return len(text), digest, own.tobytes(), other.tobytes(), likeness(own, other), likeness(own, after)


_COLUMNS = {
    "n_chars": pa.int64(), "edited_sha256": pa.binary(), "fingerprint": pa.binary(), "edited_fingerprint": pa.binary(),
    "near_edited": pa.float64(), "near_next": pa.float64(),
}
_SCHEMA = (
    "n_chars bigint, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"
)


def _batch(ids: pa.Array, rows: list[tuple], **more: pa.Array) -> pa.RecordBatch:
    columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(_COLUMNS.values())]
    return pa.RecordBatch.from_arrays([ids, *columns, *more.values()], ["doc_id", *_COLUMNS, *more])


def fingerprints_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document of ``docs`` (doc_id, text), of an edited version, and how alike they are.

    The edited version ends in the start of the next document by doc_id; after the last comes the first. Rows without
    an id come first; rows with the same id are ordered by a hash of their texts. A null text is an empty one. The
    only row of a table follows itself. An empty table gives an empty result.

    Documents are range-partitioned by id and read in order, so the next one is at hand. Only the last document of a
    partition has to meet the first of another: one row per partition.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    tie = F.xxhash64("text")
    ordered = texts.repartitionByRange(F.col("doc_id"), tie).sortWithinPartitions("doc_id", tie)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        before = None
        for batch in batches:
            ids, rows, heads = [], [], []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text").to_pylist()):
                own = fingerprint(text)
                if before is None:
                    ids.append(doc_id), rows.append((None,) * 6), heads.append((part, True, text))
                else:
                    ids.append(before[0]), rows.append(_compared(*before[1:], text, own)), heads.append((None,) * 3)
                before = doc_id, text, own
            yield edge_batch(batch, ids, rows, heads)
        if before is not None:
            yield edge_batch(batch, [before[0]], [(None,) * 6], [(part, False, before[1])])

    def edge_batch(batch, ids, rows, heads):
        parts, firsts, kept = (pa.array([h[i] for h in heads], t) for i, t in enumerate((pa.int32(), pa.bool_(), pa.string())))
        return _batch(pa.array([i.as_py() for i in ids], batch.schema.field("doc_id").type), rows, part=parts, first=firsts, text=kept)

    seen = cut_lineage(
        ordered.mapInArrow(work, f"doc_id {kind}, {_SCHEMA}, part int, first boolean, text string"), docs.sparkSession, "order-minhash"
    )
    every = Window.orderBy("part")
    firsts = seen.where("first").select("part", "text")
    turn = firsts.select("part").withColumn("after", F.coalesce(F.lead("part").over(every), F.min("part").over(Window.partitionBy())))
    following = turn.join(firsts.select(F.col("part").alias("after"), F.col("text").alias("following")), "after")
    lasts = seen.where("not first").select("part", "doc_id", "text").join(following, "part")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("text").to_pylist(), batch.column("following").to_pylist())
            yield _batch(batch.column("doc_id"), [_compared(a, fingerprint(a), b, fingerprint(b)) for a, b in pairs])

    edges = lasts.select("doc_id", "text", "following").mapInArrow(close, f"doc_id {kind}, {_SCHEMA}")
    found = seen.where("first is null").drop("part", "first", "text").union(edges)
    # Bytes take half the space of their hexadecimal digits in the table above.
    return found.withColumns({c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")})
