"""Groups of near-duplicate documents: an exact n-gram Jaccard join on partition-enumeration signatures.

A document is the set of its distinct word shingles. Two sets with a Jaccard similarity of at least s differ in a
bounded number k of elements. The domain of shingles is cut into partitions, and these are put into groups, so that the
two sets differ in few partitions of at least one group. Every choice of its other partitions gives a signature: the
hash of all that a set has in them. So similar sets share a signature, and it stands for a large part of a short text:
texts made from one template rarely share one unless they are similar. Sets are compared only within classes of about
equal size, which fix k.

1. Every document gives its set's fingerprint and its signatures. Documents with equal sets are one node from here on.
2. Signatures that only one node has are dropped. The rows of the most frequent ones are spread over tasks meanwhile.
3. In every signature's group each node is compared with the group's most central node only, so a group of n copies
   costs n comparisons, not n * n.
4. Pairs of a group that are still in different components are compared too, unless their sketches rule out the
   similarity. A sketch has a bit for each of 1024 ranges of hashes, set if the range holds an odd number of the set's
   elements. Every element that only one of two sets has changes one bit, so the sets differ in as many elements at
   least as their sketches do in bits.

Similarities are computed on whole sets, so the groups are those that all links would give. The links themselves are not
listed: pairs that are in one group already are never compared.

Signatures and sets are larger than the texts. Both are kept in parts, by ranges of hashes, and shuffled a part at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawline.llm.components import connected_components
from drawline.llm.rows import unwrapped, wrapped
from drawline.llm.scratch import Scratch
from drawline.llm.words import NOT_SPACE, mix, windows, word_hashes
from drawline.session import cut_lineage

BAND = 1.3  # ratio of the largest to the smallest set size of a class
MOST_SIGNATURES = 20  # of a set in one class and partitioning, if it may differ in fewer elements than that
LEVELS = 4  # independent partitionings for sets that leave too many partitions empty
SKETCH_LONGS = 16
FREQUENT = 1000  # signatures of a part at most whose rows are spread over tasks
PARTS = 4  # ranges of hashes; each goes through its shuffles alone, so that these take a part of the disk space only
_TINY = 1e-9


@dataclass(frozen=True)
class SizeClass:
    """How the sets of some sizes are signed: those from ``low`` to ``high`` elements.

    There are ``groups`` of partitions. A row of ``choices`` marks the partitions of a group that a signature covers.
    ``spare`` signatures of a set may be without content.
    """

    low: int
    high: int
    groups: int
    choices: np.ndarray
    spare: int = 0


@lru_cache(1024)
def _scheme(differ: int) -> tuple[int, np.ndarray, int]:
    """Groups, choices and spare signatures for sets that differ in up to ``differ`` elements.

    Some group holds no more than its share of the differences, rounded down. Leaving out so many partitions, in every
    way, leaves one choice in which the sets agree. Of the schemes with few enough signatures, the one whose signatures
    cover the largest part of a set is taken.
    """
    best = (0.0, differ + 1, 1, 0)
    for groups in range(1, differ + 1):
        out = differ // groups
        for parts in range(out + 1, MOST_SIGNATURES + 1):
            if groups * math.comb(parts, out) <= MOST_SIGNATURES:
                best = max(best, ((parts - out) / (groups * parts), groups, parts, out))
    _, groups, parts, out = best
    if not out:
        # Each group is one partition. Some small ones will be empty, so there are more than needed.
        spare = 1 + differ // 16
        return groups + spare, np.ones((1, 1), np.uint64), spare
    choices = np.ones((math.comb(parts, out), parts), np.uint64)
    for row, left_out in zip(choices, combinations(range(parts), out)):
        row[list(left_out)] = 0
    return groups, choices, 0


@lru_cache(16)
def _classes(similarity: float, up_to: int) -> list[SizeClass]:
    """Size classes for sets of up to so many elements.

    A class holds the pairs whose smaller set has a size in its band. With a as the smaller size, such pairs differ
    in at most a * (1 - s) / s elements. A class in which only equal sets are similar needs no signatures.
    """
    out, low = [], 1
    while low <= up_to:
        high = max(low, int(low * BAND))
        differ = int(high * (1 - similarity) / similarity + _TINY)
        if differ:
            out.append(SizeClass(low, int(high / similarity + _TINY), *_scheme(differ)))
        low = high + 1
    return out


@lru_cache(4096)
def _edges(partitions: int) -> np.ndarray:
    """The bounds of equal ranges of 64-bit hashes."""
    return np.array([(j << 64) // partitions for j in range(1, partitions)], np.uint64)


def signatures(shingles: np.ndarray, similarity: float) -> np.ndarray:
    """The signatures of one set, given as sorted distinct hashes.

    A signature without content says nothing, so it is left out. A set with more such ones than its class can spare also
    gives signatures under another partitioning, and in the end those without content as well. Sets that agree only where
    both have nothing do so together, and so meet there.
    """
    n, out = len(shingles), []
    for own_class in _classes(similarity, 1 << max(n, 1).bit_length()):
        if not own_class.low <= n <= own_class.high:
            continue
        groups, parts = own_class.groups, own_class.choices.shape[1]
        for level in range(LEVELS):
            own = shingles if level == 0 else np.sort(mix(shingles ^ np.uint64(level)))
            cuts = np.concatenate(([0], np.searchsorted(own, _edges(groups * parts)), [n]))
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(mix(own + np.uint64(own_class.low * LEVELS + level)), out=sums[1:])
            content, sizes = np.diff(sums[cuts]), np.diff(cuts).astype(np.uint64)
            if parts > 1:
                content, sizes = ((x.reshape(groups, parts) @ own_class.choices.T).ravel() for x in (content, sizes))
            out.append(content[sizes > 0])
            if np.count_nonzero(sizes == 0) <= own_class.spare:
                break
        else:
            out.append(mix(np.flatnonzero(sizes == 0).astype(np.uint64) + np.uint64(own_class.low << 32)))
    return mix(np.unique(np.concatenate(out))) if out else np.zeros(0, np.uint64)


def _sets(column: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, hashes, bounds in word_hashes(column, NOT_SPACE):
        for i, j in zip(bounds[:-1], bounds[1:]):
            runs = np.sort(windows(hashes[i:j], shingle))
            yield runs[np.concatenate(([True], runs[1:] != runs[:-1]))] if len(runs) else runs


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _part_names(name: str) -> list[str]:
    return [f"{name}_{part}" for part in range(PARTS)]


def _part_lists(arrays: list[np.ndarray]) -> list[pa.Array]:
    """A column of lists for each part: the hashes of every array that lie in its range."""
    places = [np.searchsorted(_edges(PARTS), own, "right") for own in arrays]
    return [_lists([own[place == part] for own, place in zip(arrays, places)]) for part in range(PARTS)]


def _fingerprints(docs: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Rows (row, doc_id, n_shingles, node, signatures in parts). A task gives a node's signatures once."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, nodes, signed = [], [], []
            for own in _sets(batch.column("text"), shingle):
                node = int(mix(own.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(own))).view(np.int64)[0])
                sizes.append(len(own))
                nodes.append(node if len(own) else None)
                signed.append(signatures(own, similarity) if node not in seen else np.zeros(0, np.uint64))
                seen.add(node)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), *_part_lists(signed)],
                ["row", "doc_id", "n_shingles", "node", *_part_names("signatures")],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row bigint, doc_id {kind}, n_shingles bigint, node bigint, " + ", ".join(f"{c} array<bigint>" for c in _part_names("signatures"))
    return docs.select(document_key(), "doc_id", "text").mapInArrow(work, schema)


def document_key() -> Column:
    """A 64-bit key of a document's id and text, named row. Rows alike in both share it and count as one document."""
    return F.xxhash64("doc_id", "text").alias("row")


def _shared(signed: DataFrame, scratch: Scratch) -> DataFrame:
    """The distinct rows (signature, node) of signatures that several nodes have.

    Rows meet by signature. One signature may stand for a large part of the corpus; the most frequent ones, which any
    with a thousandth of all rows are among, count as shared without a look at their nodes, so that their rows need not meet.
    """
    top = signed.agg(F.expr(f"approx_top_k(signature, {FREQUENT}, {10 * FREQUENT})").alias("top"))
    frequent = scratch.keep(top.select(F.inline("top")).where("count > 1").select(F.col("item").alias("signature"), F.lit(True).alias("frequent")), "frequent")
    spread = signed.join(F.broadcast(frequent), "signature", "left").select("signature", "node", F.when(F.col("frequent"), F.col("node")).alias("spread"))
    group = Window.partitionBy("signature", "spread")
    several = F.col("spread").isNotNull() | (F.min("node").over(group) != F.max("node").over(group))
    return spread.withColumn("several", several).where("several").select("signature", "spread", "node").distinct().drop("spread")


def _sketch(shingles: np.ndarray) -> np.ndarray:
    bits = (64 * SKETCH_LONGS).bit_length() - 1
    odd = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _node_sets(docs: DataFrame, nodes: DataFrame, shingle: int) -> DataFrame:
    """Rows (node, size, sketch, shingles in parts) for nodes (row, node), read from the text of one document each."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(batch.column("text"), shingle))
            sizes = pa.array(map(len, sets), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), sizes, _lists([_sketch(own) for own in sets]), *_part_lists(sets)],
                ["node", "size", "sketch", *_part_names("shingles")],
            )

    # Rows alike lie together after the join already, so that only texts are shuffled, and no sets.
    texts = docs.select(document_key(), "text").join(nodes, "row").dropDuplicates(["row"]).select("node", "text")
    schema = "node bigint, size bigint, sketch array<bigint>, " + ", ".join(f"{c} array<bigint>" for c in _part_names("shingles"))
    return texts.mapInArrow(work, schema)


def _may_differ(similarity: float) -> Column:
    """The number of elements that may be in only one of the sets a and b if they are similar."""
    return (1 - similarity) / (1 + similarity) * (F.col("size_a") + F.col("size_b")) + _TINY


def _may_be_similar(similarity: float) -> Column:
    """Whether the sketches of a and b allow their sets to be similar."""
    differ = sum((F.bit_count(F.get("sketch_a", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i)))) for i in range(SKETCH_LONGS)), F.lit(0))
    return differ <= _may_differ(similarity)


def _links(pairs: DataFrame, sets: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar, of pairs (a, b, spare) whose sets may differ in ``spare`` elements.

    Sets are compared a part at a time. A pair goes as soon as the parts so far differ in more than that.
    """
    pairs = scratch.keep(pairs, name)
    for part in _part_names("shingles"):
        first = sets.select(F.col("node").alias("a"), F.col(part).alias("x"))
        second = sets.select(F.col("node").alias("b"), F.col(part).alias("y"))
        differ = F.size("x") + F.size("y") - 2 * F.size(F.array_intersect("x", "y"))
        compared = pairs.join(first, "a").join(second, "b").select("a", "b", (F.col("spare") - differ).alias("spare"))
        pairs = scratch.keep(compared, f"{name}-{part}").where("spare >= 0")
    return pairs.select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row (row, doc_id, n_shingles, node, component_id) per row of ``docs`` (doc_id, text; others are ignored).

    Words are lower-cased (A-Z) runs of anything but white space; a text with fewer words than a shingle is one
    shingle. component_id is the smallest doc_id that similar texts lead to, its own included. A document without
    words, or without text, is linked with nothing. Documents without a doc_id take part and never name a component;
    a component of such documents alone has a null component_id. Repeated rows are linked like any equal texts. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    full = scratch.keep(_fingerprints(docs, shingle, similarity), "fingerprints")
    parts = _part_names("signatures")
    for part in parts:
        scratch.keep(_shared(full.select(F.explode(part).alias("signature"), "node"), scratch), part)
        scratch.remove("frequent")
    shared = scratch.read(*parts)
    # The signatures take far more space than the rest, and most of them are of no more use.
    signed = F.greatest(*[F.size(part) for part in parts]) > 0
    prints = scratch.keep(full.select("row", "doc_id", "n_shingles", "node", signed.alias("signed")), "documents")
    scratch.remove("fingerprints")

    nodes = shared.select("node").distinct().join(prints.where("signed"), "node")
    nodes = nodes.groupBy("node").agg(F.min("row").alias("row"))
    sets = scratch.keep(_node_sets(docs, nodes, shingle), "shingles")

    # Totals per group are written before they meet the group's rows: Spark can split the partitions of a join between
    # tables, but not those of a join with an aggregate on the same key, and one group may hold much of the corpus.
    sizes = scratch.keep(shared.groupBy("signature").agg(F.count("*").alias("size")), "sizes")
    central = shared.join(sizes, "signature").groupBy("node").agg(F.sum("size").alias("weight"))
    hubs = shared.join(central, "node").groupBy("signature").agg(F.max(F.struct("weight", "node"))["node"].alias("b"))
    hubs = scratch.keep(hubs, "hubs")
    stars = shared.join(hubs, "signature").where("node != b").select(F.col("node").alias("a"), "b").distinct()
    a, b = _sides(sets.select("node", "size", "sketch"))
    stars = stars.join(a, stars["a"] == a["node_a"]).join(b, stars["b"] == b["node_b"]).where(_may_be_similar(similarity))
    roots = connected_components(_links(stars.select("a", "b", _may_differ(similarity).alias("spare")), sets, scratch, "stars"))

    rest = _links(_open_pairs(shared, sets, roots, similarity, scratch), sets, scratch, "pairs")
    roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(rest))

    rows = prints.drop("signed").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = rows.where("node is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rows.join(scratch.keep(first, "names"), "root", "left")
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    found = named.select("row", "doc_id", "n_shingles", F.col("root").alias("node"), own.alias("component_id"))
    found = cut_lineage(found, spark, "near-duplicates")
    scratch.remove()
    return found


def _sides(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two copies of a table for the two sides of a pair, with columns named after the side; signature stays."""
    a, b = (nodes.select(*[F.col(c).alias(c if c == "signature" else f"{c}_{side}") for c in nodes.columns]) for side in "ab")
    return a, b


def _open_pairs(shared: DataFrame, sets: DataFrame, roots: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """Pairs (a, b, spare) that share a signature, lie in different components and may still be similar."""
    placed = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = placed.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    several = scratch.keep(several.where("low != high").select("signature"), "open-groups")
    placed = placed.join(several, "signature")
    placed = scratch.keep(placed.join(sets.select("node", "size", "sketch"), "node"), "open")
    a, b = _sides(placed)
    apart = (F.col("node_a") < F.col("node_b")) & (F.col("root_a") != F.col("root_b"))
    pairs = a.join(b, (a["signature"] == b["signature"]) & apart & _may_be_similar(similarity))
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), _may_differ(similarity).alias("spare")).distinct()


def keep_one_of_each(docs: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns kept.

    The one with the smallest doc_id stays (a document without an id only where no other has one). Documents without
    words are alike to nothing and all stay. Of rows alike in doc_id and text one stays.
    """
    found = near_duplicates(docs, shingle, similarity)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = found.groupBy(F.coalesce("node", "row").alias("group")).agg(F.min(order)["row"].alias("row"))
    kept = wrapped(docs).join(first.select("row").distinct(), "row", "left_semi")
    return unwrapped(kept.dropDuplicates(["row"]), docs)
