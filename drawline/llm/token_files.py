"""Token ids of a corpus in flat binary files.

A folder holds parts in ascending order of doc_id. A part has three files: ``ids`` with unsigned little-endian
integers (16 bits if the vocabulary allows, else 32), ``offsets`` with the 64-bit places in ``ids`` where each document
begins and the last one ends, and ``docs``, an Arrow file of the doc_ids. Readers map the files into memory. A part's
base is the number of ids in the parts before it.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawline.llm.words import BLOCK_BYTES, slice_hashes, text_bytes
from drawline.session import cut_lineage

KNOWN_PIECES = 4_000_000  # a worker starts to learn anew beyond this number; each takes about 30 bytes
_OTHER, _LETTER, _MARK, _QUOTE, _SPACE, _WHITE = range(6)


@lru_cache(1)
def _classes() -> np.ndarray:
    kinds = np.full(256, _OTHER, np.uint8)
    kinds[0x21:0x7F] = _MARK
    for first, last in ("09", "AZ", "az"):
        kinds[ord(first) : ord(last) + 1] = _LETTER
    kinds[ord("'")], kinds[ord(" ")] = _QUOTE, _SPACE
    kinds[0x09:0x0E] = _WHITE
    return kinds


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Marks places in UTF-8 text where a byte-level BPE tokenizer surely begins a new unit.

    Such tokenizers first split a text into words (each with the space before it), runs of marks and white space, and
    merge bytes within these only. Places next to characters that are neither ASCII nor accented Latin letters, and
    next to wider white space, are left out, as those need the tokenizer's own rules.
    """
    kinds = np.concatenate(([_OTHER], _classes()[data], [_OTHER]))
    accents = np.flatnonzero(data[:-1] == 0xC3)
    accents = accents[(data[accents + 1] != 0x97) & (data[accents + 1] != 0xB7)]  # the signs for times and divided by
    kinds[accents + 1] = kinds[accents + 2] = _LETTER
    before, own, after = kinds[:-2], kinds[1:-1], kinds[2:]
    solid = (kinds >= _LETTER) & (kinds <= _QUOTE)
    lone = solid[:-2] & solid[2:] & (own >= _SPACE)
    starts = lone | ((before == _LETTER) & (own == _MARK))
    starts[1:] |= lone[:-1] & (own[:-1] == _WHITE)
    return starts


class Encoder:
    """A byte-level BPE tokenizer that encodes each distinct piece of text once."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = list(self.tokenizer.get_added_tokens_decoder().values())
        longest_first = sorted((t.content.encode() for t in added), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, longest_first))) if added else None
        # Tokens with rules about what stands beside them need the whole text.
        self.whole = self.tokenizer.normalizer is not None or any(t.lstrip or t.rstrip or t.single_word for t in added)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.ids = np.zeros(0, np.int32), np.zeros(0, self.kind)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Add pieces given with their sorted hashes."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        places = len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.places = np.insert(self.hashes, at, hashes), np.insert(self.places, at, places)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), self.kind, int(sizes.sum()))])

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of texts as (the ids of all texts in turn, each text's number of ids)."""
        data, offsets = text_bytes(column)
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + 4 * BLOCK_BYTES, "right")) - 1)
            yield self._block(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            first = last

    def _added_tokens(self, raw: bytes, bounds: np.ndarray) -> list[tuple[int, int]]:
        """Where added tokens stand in the texts, or the texts that hold one if they have to be encoded whole."""
        found = [m.span() for m in self.added.finditer(raw)] if self.added else []
        # A match may reach from one text into the next, so the texts that it touches are searched one by one.
        texts = {i for a, b in found for i in range(np.searchsorted(bounds, a, "right") - 1, np.searchsorted(bounds, b))}
        spans = []
        for a, b in ((int(bounds[i]), int(bounds[i + 1])) for i in sorted(texts)):
            own = [m.span() for m in self.added.finditer(raw, a, b)]
            spans += [(a, b)] if own and self.whole else own
        return spans

    def _block(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, self.kind), np.zeros(len(bounds) - 1, np.int64)
        starts, raw = piece_starts(data), data.tobytes()
        added = self._added_tokens(raw, bounds)
        for a, b in added:
            starts[a:b] = False
        # Texts meet without white space here: what stands next to their edges may not be cut as in the text alone.
        # The same holds for the text on either side of an added token.
        edges = np.concatenate([bounds, np.array(added, bounds.dtype).ravel()])
        for near in (edges - 1, edges, edges + 1):
            starts[near[(near > 0) & (near < len(data))]] = False
        starts[edges[edges < len(data)]] = True
        starts = np.flatnonzero(starts)
        ends = np.append(starts[1:], len(data))
        hashes, one, which = np.unique(slice_hashes(data, starts, ends, fold=False), return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_PIECES or len(self.ids) > 8 * KNOWN_PIECES:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = at == len(self.hashes)
        new[~new] = self.hashes[at[~new]] != hashes[~new]
        if new.any():
            self._learn(hashes[new], [raw[i:j].decode() for i, j in zip(starts[one[new]].tolist(), ends[one[new]].tolist())])
            at = np.searchsorted(self.hashes, hashes)
        at = at[which]
        sizes = self.sizes[at].astype(np.int64)
        sums = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(self.places[at] - sums[:-1], sizes) + np.arange(sums[-1])]
        return ids, np.diff(sums[np.searchsorted(starts, bounds)])


@lru_cache(1)
def encoder(path: str) -> Encoder:
    """The worker's encoder; what it has learnt serves the tasks that follow."""
    return Encoder(path)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end: int = 0) -> DataFrame:
    """Write the ids of ``docs`` (doc_id, text) to ``folder``, each document with ``end`` after its last id.

    Returns a row (part, file, width, docs, ids, base) per part; width is the number of bytes of an id. Rows without a
    doc_id come first; a null text has no ids but the end. An empty table has no parts. Files get new names in each
    attempt of a task, and only those of the attempts that count are listed.
    """
    tie = F.xxhash64("text")
    ordered = docs.select("doc_id", "text").repartitionByRange(F.col("doc_id"), tie).sortWithinPartitions("doc_id", tie)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = encoder(tokenizer), TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        name, written, sizes = f"part-{part:06d}-{uuid.uuid4().hex}", 0, 0
        for batch in batches:
            if not sizes:
                store.create_dir(root, recursive=True)
                ids, offsets, listed = (store.open_output_stream(f"{root}/{name}.{x}") for x in ("ids", "offsets", "docs"))
                table = pa.ipc.new_file(listed, pa.schema([batch.schema.field("doc_id")]))
                offsets.write(np.zeros(1, "<i8").tobytes())
            for found, counts in own.encode(batch.column("text")):
                ends = np.cumsum(counts)
                ids.write(np.insert(found, ends, end).tobytes())
                offsets.write((written + ends + np.arange(1, len(ends) + 1)).astype("<i8").tobytes())
                written += len(found) + len(ends)
            table.write_batch(batch.select(["doc_id"]))
            sizes += len(batch)
        if sizes:
            for file in (table, ids, offsets, listed):
                file.close()
            kind = pa.array([own.kind.itemsize], pa.int32())
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "width": kind, "docs": [sizes], "ids": [written]})

    schema = "part bigint, file string, width int, docs bigint, ids bigint"
    parts = cut_lineage(ordered.mapInArrow(work, schema), docs.sparkSession, "parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def _mapped(store: fs.FileSystem, path: str) -> pa.Buffer:
    """A file's bytes: mapped into memory where the store has local files, read otherwise."""
    if isinstance(store, fs.LocalFileSystem):
        return pa.memory_map(path).read_buffer()
    with store.open_input_file(path) as file:
        return file.read_buffer()


def read_tokens(parts: DataFrame, folder: str, doc_id: str = "bigint") -> DataFrame:
    """One row (doc_id, start, n_tokens, ids_crc32) per document of the listed parts, read from their files.

    start counts the ids of all documents before. ids_crc32 is taken over the ids as 32-bit little-endian integers.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file, width, base in zip(*(batch.column(c).to_pylist() for c in ("file", "width", "base"))):
                ids = np.frombuffer(_mapped(store, f"{root}/{file}.ids"), f"<u{width}")
                offsets = np.frombuffer(_mapped(store, f"{root}/{file}.offsets"), "<i8")
                at = 0
                with pa.ipc.open_file(_mapped(store, f"{root}/{file}.docs")) as listed:
                    for i in range(listed.num_record_batches):
                        docs = listed.get_batch(i).column(0)
                        cuts = offsets[at : at + len(docs) + 1]
                        sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]
                        yield pa.RecordBatch.from_arrays(
                            [docs, pa.array(base + cuts[:-1]), pa.array(np.diff(cuts)), pa.array(sums, pa.int64())],
                            ["doc_id", "start", "n_tokens", "ids_crc32"],
                        )
                        at += len(docs)

    schema = f"doc_id {doc_id}, start bigint, n_tokens bigint, ids_crc32 bigint"
    return parts.select("file", "width", "base").repartition(max(1, parts.count())).mapInArrow(work, schema)
