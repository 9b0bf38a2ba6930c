"""Mixing the sources of a corpus to target weights by balanced sampling with the cube method.

Each source gets a target number of words. Its documents are taken target / size times on average: a whole number of
times each, and once more with the probability that is left. The cube method draws these extra times. It moves the
probabilities along directions that change neither the expected words nor the expected number of documents, until
each is 0 or 1, but for two documents at most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawline.llm.rows import unwrapped, wrapped
from drawline.session import cut_lineage

BLOCK = 50_000  # documents that one task balances at once
WORD = r"[^\x20\x09-\x0D]+"
_EDGE = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Rows (source, source_size, target) from (source, size).

    The sources by code point, null last, take the weights in turn and repeating. Together the targets are ``share``
    of all sizes. A target stops at ``most`` times its source's size; what it can't hold goes to the others by weight.
    So every target is the lesser of its limit and its weight times one common level, which follows from running sums
    over the sources ordered by limit / weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    totals = totals.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    ranked = Window.orderBy(F.col("limit") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    full, every = ranked.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(full), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(full), F.lit(0.0))
    totals = totals.withColumn("level", left / open_weight).withColumn("place", F.row_number().over(ranked))
    holds = F.col("level") * F.col("weight") <= F.col("limit")
    level = F.min_by(F.when(holds, F.col("level")), F.when(holds, F.col("place"))).over(every)
    target = F.least(F.col("limit"), F.coalesce(level * F.col("weight"), F.col("limit")))
    return totals.select("source", "source_size", target.alias("target"))


def fly(size: np.ndarray, chance: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Chances moved to 0 or 1, but for two at most, with the sums of chance and size * chance unchanged.

    Three undecided documents always have a direction that keeps both sums. A step along it, to either side, decides
    one of them; the side is drawn so that every chance stays the same on average.
    """
    chance = chance.astype(float).tolist()
    size = size.astype(float).tolist()
    open_, rest = [], iter(range(len(chance)))
    while True:
        open_ = [i for i in open_ if 0 < chance[i] < 1]
        while len(open_) < 3 and (i := next(rest, None)) is not None:
            if 0 < chance[i] < 1:
                open_.append(i)
        if len(open_) < 3:
            return np.array(chance)
        i, j, k = open_
        move = (size[j] - size[k], size[k] - size[i], size[i] - size[j])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        moves = [(x, m) for x, m in zip(open_, move) if m]
        ahead = min((1 - chance[x]) / m if m > 0 else chance[x] / -m for x, m in moves)
        back = min(chance[x] / m if m > 0 else (1 - chance[x]) / -m for x, m in moves)
        step = ahead if rng.random() * (ahead + back) < back else -back
        for x, m in moves:
            moved = chance[x] + step * m
            chance[x] = 0.0 if moved < _EDGE else 1.0 if moved > 1 - _EDGE else moved


def land(size: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """The two documents at most that are left, decided so that the number of documents comes nearest to its expected sum.

    Then the words may still be far off. As long as it brings them nearer, a document that was taken and one that was not
    change places, the best fitting two first. Where no such two are left, single documents change sides.
    """
    left = np.flatnonzero((chance > 0) & (chance < 1))
    if not len(left):
        return chance
    options = np.array(np.meshgrid(*[[0.0, 1.0]] * len(left))).reshape(len(left), -1).T
    errors = (options - chance[left]) @ size[left]
    counts = np.abs((options - chance[left]).sum(axis=1)).round(9)
    best = np.lexsort((np.abs(errors), counts))[0]
    chance, error = chance.copy(), errors[best]
    chance[left] = options[best]
    while (pair := _best_exchange(size, chance, error)) is not None:
        out, into = pair
        chance[out], chance[into], error = 0.0, 1.0, error + size[into] - size[out]
    while True:
        change = np.where(chance == 1, -size, size)
        i = np.argmin(np.abs(error + change))
        if abs(error + change[i]) >= abs(error):
            return chance
        chance[i], error = 1 - chance[i], error + change[i]


def _best_exchange(size: np.ndarray, chance: np.ndarray, error: float) -> tuple[int, int] | None:
    """The taken document and the other one whose exchange leaves the smallest error; None if none makes it smaller."""
    taken, others = np.flatnonzero(chance == 1), np.flatnonzero(chance == 0)
    if not len(taken) or not len(others):
        return None
    others = others[np.argsort(size[others], kind="stable")]
    wanted = size[taken] - error
    above = np.searchsorted(size[others], wanted).clip(0, len(others) - 1)
    near = np.stack([(above - 1).clip(0), above])
    errors = np.abs(size[others][near] - wanted)
    side, i = np.unravel_index(np.argmin(errors), errors.shape)
    return (taken[i], others[near[side, i]]) if errors[side, i] < abs(error) - _EDGE else None


def mixture(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """One row (row, doc_id, source, size, source_size, target, copies) per row of ``docs`` (doc_id, text, source).

    size is the text's number of words (0 for a null text), copies how many times the mix takes the document: never
    more than ``most`` rounded up. Large sources are balanced in blocks of documents; what a block leaves open is
    balanced again with what the others leave. Documents without a source are a source of their own. The same rows
    give the same mix. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "source", size.alias("size"))
    sized = cut_lineage(sized, spark, "sizes")
    targets = source_targets(sized, weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A rate within rounding error of a whole number is that number.
    rate = F.when(F.abs(rate - F.round(rate)) < _EDGE, F.round(rate)).otherwise(rate)
    rated = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    rated = rated.withColumn("copies", F.floor(rate)).withColumn("chance", rate - F.floor(rate))
    done, level = [], 0
    while True:
        rated = cut_lineage(_balanced(rated, seed, level), spark, "balanced")
        undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(rated.where(~undecided))
        rated, level = rated.where(undecided), level + 1
        if rated.isEmpty():
            break
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    copies = (F.col("copies") + F.col("chance")).cast("bigint")
    return out.select("row", "doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def _balanced(rated: DataFrame, seed: int, level: int) -> DataFrame:
    """One flight within each block of each source; a source that is one block lands."""
    blocks = rated.groupBy("source").agg((1 + F.floor(F.count("*") / BLOCK)).alias("blocks"))
    rated = rated.join(blocks, rated["source"].eqNullSafe(blocks["source"])).drop(blocks["source"])
    rated = rated.withColumn("block", F.pmod(F.xxhash64(F.lit(level), "row"), "blocks"))

    def balance(rows: pd.DataFrame) -> pd.DataFrame:
        # Long documents are decided first, so that short ones are left.
        rows = rows.sort_values(["size", "row"], ascending=[False, True], kind="stable")
        rng = np.random.default_rng([seed, level, int(rows["row"].iloc[0]) & (2**63 - 1)])
        rows["chance"] = fly(rows["size"].to_numpy(), rows["chance"].to_numpy(), rng)
        if rows["blocks"].iloc[0] == 1:
            rows["chance"] = land(rows["size"].to_numpy(), rows["chance"].to_numpy())
        return rows[out]

    out = [c for c in rated.columns if c not in ("blocks", "block")]
    return rated.groupBy("source", "block").applyInPandas(balance, rated.select(out).schema)


def mixed(docs: DataFrame, **how) -> DataFrame:
    """The documents of the mix, all columns kept, each as often as ``mixture`` takes it.

    Documents without words add nothing to a mix; how often they are taken follows their source's rate like any other's.
    Of rows alike in doc_id and text, one stands for all. An empty table gives an empty one.
    """
    copies = mixture(docs, **how).groupBy("row").agg(F.sum("copies").alias("copies")).where("copies > 0")
    # Rows alike in id and text share a key, and copies counts all of them.
    taken = wrapped(docs).join(copies, "row").dropDuplicates(["row"])
    return unwrapped(taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))), docs)
