"""Exact clustering of vectors around centroids, reading most vectors as short codes only (a VA-file).

Each dimension is cut into 64 cells, so that six bits say in which cell an entry lies. From a code alone, tables give
the least and the greatest distance that its vector can have to each centroid. Where one centroid's greatest distance is
below the least of all others, the nearest one is known. Only where such ranges overlap are the vectors themselves read,
and compared exactly.

Vectors are whole numbers (see ``vectors.in_steps``), so distances, sums and ties are exact. They lie in flat files of
32-bit integers in the shared checkpoint folder. The codes are a table with a row per block of vectors, which also says
in which cluster each vector is, so that a round reads only vectors that are near a border or change their cluster.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawline.llm.scratch import Scratch
from drawline.session import cut_lineage

BITS = 6  # of each dimension's cell; with fewer, the ranges of most vectors overlap in 64 dimensions
CELLS = 1 << BITS
SAMPLE = 4096  # about so many vectors, chosen by hash, give the borders of the cells; twice as many at most
BLOCK = 4096  # vectors in a row of the table of codes
NEARBY = 64  # vectors that are not needed are read along if they part needed ones by no more than this
NONE = 0xFFFF  # the cluster of a vector before the first round

BLOCKS = "file string, start bigint, ids array<bigint>, codes binary, low binary, high binary, clusters binary"


def cell_borders(sample: np.ndarray) -> np.ndarray:
    """For each dimension, the first value of all cells but the lowest: equally wide cells over the sample's range."""
    return np.ceil(np.linspace(sample.min(0), sample.max(0) + 1, CELLS + 1)[1:-1]).astype(np.int64).T


def encode(x: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The cells of each vector, packed into bytes."""
    cells = np.column_stack([np.searchsorted(edges, x[:, j], "right") for j, edges in enumerate(borders)])
    bits = np.unpackbits(cells.astype(np.uint8)[..., None], axis=2)[..., 8 - BITS :]
    return np.packbits(bits.reshape(len(x), -1), axis=1)


def decode(codes: np.ndarray, dims: int) -> np.ndarray:
    bits = np.unpackbits(codes, axis=1, count=dims * BITS).reshape(len(codes), dims, BITS)
    return np.packbits(bits, axis=2)[..., 0] >> (8 - BITS)


def distance_tables(borders: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each dimension, cell and centroid: the least and greatest squared distance along that dimension.

    ``low`` and ``high`` are the least and greatest entry of each dimension among the vectors in question.
    """
    first = np.maximum(np.column_stack([low, borders]), low[:, None])
    last = np.minimum(np.column_stack([borders - 1, high]), high[:, None])
    c = centroids.T[:, None, :]
    to_first, to_last = first[..., None] - c, c - last[..., None]
    least = np.maximum(np.maximum(to_first, to_last), 0) ** 2
    most = np.maximum(np.abs(to_first), np.abs(to_last)) ** 2
    return np.stack([least, most])


def nearest_by_cells(cells: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The centroid with the least greatest distance for each vector's cells, and whether no other can be as near."""
    least, most = (sum(table[cells[:, j]] for j, table in enumerate(bound)) for bound in tables)
    best = most.argmin(1)
    return best, (least <= most.min(1)[:, None]).sum(1) == 1


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * (x @ centroids.T) + (centroids * centroids).sum(1)


def _read(file: pa.NativeFile, start: int, wanted: np.ndarray, dims: int) -> np.ndarray:
    """The vectors at the given ascending places of a block that begins at ``start``; near ones are read together."""
    out = np.empty((len(wanted), dims), np.int64)
    cuts = np.flatnonzero(np.diff(wanted) > NEARBY) + 1
    for a, b in zip([0, *cuts], [*cuts, len(wanted)]):
        first, last = int(wanted[a]), int(wanted[b - 1])
        data = file.read_at(4 * dims * (last - first + 1), 4 * dims * (start + first))
        out[a:b] = np.frombuffer(data, "<i4").reshape(-1, dims)[wanted[a:b] - first]
    return out


@dataclass
class VectorFile:
    """Vectors in flat files of ``folder`` and the table of their codes."""

    folder: str
    borders: np.ndarray
    blocks: DataFrame

    def _scan(self, centroids: np.ndarray, all_vectors: bool):
        """A function over the table of codes that yields each block's row, its ids, old and new clusters, and the
        vectors that were read: those near a border and those that move, or all of them."""
        borders, folder = self.borders, self.folder
        dims = len(borders)

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            store, root = fs.FileSystem.from_uri(folder)
            for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))):
                codes = np.frombuffer(row["codes"], np.uint8).reshape(len(row["ids"]), -1)
                low, high = (np.frombuffer(row[side], np.int64) for side in ("low", "high"))
                old = np.frombuffer(row["clusters"], np.uint16)
                new, sure = nearest_by_cells(decode(codes, dims), distance_tables(borders, low, high, centroids))
                read = np.flatnonzero(~sure | (new != old) | all_vectors)
                vectors = np.empty((0, dims), np.int64)
                if len(read):
                    with store.open_input_file(f"{root}/{row['file']}") as file:
                        vectors = _read(file, row["start"], read, dims)
                    near = ~sure[read]
                    new[read[near]] = squared_distances(vectors[near], centroids).argmin(1)
                yield row, old, new, read, vectors

        return blocks

    def reassign(self, centroids: np.ndarray, scratch: Scratch, name: str) -> tuple[VectorFile, np.ndarray, np.ndarray, int]:
        """Put each vector into the cluster of its nearest centroid, the first of equally near ones.

        Returns the file with the new clusters, how much the sums and counts of the clusters changed, and how many
        vectors were read.
        """
        scan, k, dims = self._scan(centroids, False), len(centroids), len(self.borders)

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row, old, new, read, vectors in scan(batches):
                change = np.zeros((k, dims + 1), np.int64)
                moved = new[read] != old[read]
                x = np.column_stack([vectors[moved], np.ones(moved.sum(), np.int64)])
                np.add.at(change, new[read][moved], x)
                known = old[read][moved] != NONE
                np.subtract.at(change, old[read][moved][known], x[known])
                row |= {"clusters": new.astype(np.uint16).tobytes(), "change": change.ravel().tolist(), "read": len(read)}
                yield pa.RecordBatch.from_pylist([row], schema)

        kinds = {"string": pa.string(), "bigint": pa.int64(), "array<bigint>": pa.list_(pa.int64()), "binary": pa.binary()}
        own = f"{BLOCKS}, change array<bigint>, read bigint"
        schema = pa.schema([(c, kinds[kind]) for c, kind in (x.split() for x in own.split(", "))])
        blocks = scratch.keep(self.blocks.mapInArrow(work, own), name)
        sums = blocks.select(F.posexplode("change").alias("i", "x")).groupBy("i").agg(F.sum(F.col("x").cast("decimal(19,0)")).alias("x"))
        change = np.zeros(k * (dims + 1), object)
        for r in sums.collect():  # a row per centroid and dimension
            change[r["i"]] = int(r["x"])
        change = change.reshape(k, dims + 1)
        read = blocks.agg(F.coalesce(F.sum("read"), F.lit(0))).first()[0]
        return VectorFile(self.folder, self.borders, blocks.drop("change", "read")), change[:, :-1], change[:, -1], read

    def members(self, centroids: np.ndarray) -> DataFrame:
        """One row (id, cluster, distance) per vector with its nearest centroid and the squared distance to it."""
        scan = self._scan(centroids, True)

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row, _, new, _, vectors in scan(batches):
                apart = vectors - centroids[new]
                columns = [pa.array(row["ids"], pa.int64()), pa.array(new.astype(np.int32)), pa.array((apart * apart).sum(1))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

        return self.blocks.mapInArrow(work, "id bigint, cluster int, distance bigint")


def write_vectors(vectors: DataFrame, borders: np.ndarray, scratch: Scratch) -> VectorFile:
    """Write ``vectors`` (id, x: array<bigint>) to flat files, and their codes to a table.

    Files get new names in each attempt of a task, and the table lists only those of the attempts that count.
    """
    folder, dims = scratch.folder("vectors"), len(borders)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, file, start = uuid.uuid4().hex, None, 0
        for batch in (b.slice(i, BLOCK) for b in batches for i in range(0, len(b), BLOCK)):
            if file is None:
                store.create_dir(root, recursive=True)
                file = store.open_output_stream(f"{root}/{name}")
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), dims)
            file.write(x.astype("<i4").tobytes())
            row = {"file": name, "start": start, "ids": batch.column("id").to_pylist(), "codes": encode(x, borders).tobytes()}
            row |= {"low": x.min(0).tobytes(), "high": x.max(0).tobytes(), "clusters": np.full(len(x), NONE, np.uint16).tobytes()}
            yield pa.RecordBatch.from_pylist([row])
            start += len(x)
        if file:
            file.close()

    return VectorFile(folder, borders, scratch.keep(vectors.select("id", "x").mapInArrow(work, BLOCKS), "codes"))


def cluster(table: DataFrame, vector: str, id: str, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Assign the vectors of ``table`` to ``k`` centroids, after ``rounds`` rounds of moving these.

    ``vector`` names an array of whole numbers, ``id`` a column of 64-bit numbers. Centroids 0, 1, ... begin as the
    vectors whose ids have the smallest SHA-256 of "seed:id", vectors with equal ids in their own order. In a round each
    vector goes to its nearest centroid by squared distance, the first of equally near ones; then each centroid that has
    vectors moves to their mean, rounded down in each dimension. Returns a row per vector:

    * ``id``, ``cluster``, and ``distance``, the squared distance to the centroid after the last round;
    * ``cluster_inertia`` and ``inertia``, the distances summed over the cluster and over all vectors, null where they
      exceed 64 bits;
    * ``centroid``.

    All vectors must have the same length, and numbers must be small enough that four times a squared distance fits 64
    bits. Rows with a null vector are left out. Rows with a null id start no cluster unless there are too few others.
    Repeated rows count as often as they stand there. With fewer than k vectors each starts a cluster; an empty table
    gives an empty one.
    """
    spark = table.sparkSession
    vectors = table.select(F.col(id).cast("bigint").alias("id"), F.col(vector).alias("x")).where("x is not null")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(key.asc_nulls_last(), "x").limit(k).collect()
    if not first:
        return vectors.selectExpr("id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "x centroid")
    centroids = np.array([r["x"] for r in first], np.int64)
    below = int(min(1.0, SAMPLE / vectors.count()) * (1 << 32))
    chosen = vectors.where(F.pmod(F.xxhash64("id", "x"), F.lit(1 << 32)) < below).limit(2 * SAMPLE)
    sample = np.array([r["x"] for r in chosen.select("x").collect()] or centroids, np.int64)

    scratch = Scratch(spark)
    file, last = write_vectors(vectors, cell_borders(sample), scratch), "codes"
    sums, counts = np.zeros(centroids.shape, object), np.zeros(len(centroids), object)
    for i in range(rounds):
        file, more, arrived, _ = file.reassign(centroids, scratch, f"round-{i}")
        scratch.remove(last)
        last, sums, counts = f"round-{i}", sums + more, counts + arrived
        filled = counts > 0
        centroids[filled] = (sums[filled] // counts[filled, None]).astype(np.int64)
    members = cut_lineage(file.members(centroids), spark, "members")
    scratch.remove()

    inertia = {r["cluster"]: int(r["d"]) for r in members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(19,0)")).alias("d")).collect()}
    rows = [(i, *(d if d < 1 << 63 else None for d in (inertia.get(i, 0), sum(inertia.values()))), c) for i, c in enumerate(centroids.tolist())]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return members.join(F.broadcast(clusters), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
