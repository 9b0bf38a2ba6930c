"""Whitened and clustered vectors against plain numpy."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from drawline.llm import centroids, queries, whitening
from drawline.llm.vectors import finite, in_steps

NAN, INF = float("nan"), float("inf")


def vectors(spark, rows):
    """A table with columns that clash with names the operators use inside."""
    return spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id bigint, v array<double>, row int, id int")


def made(n=300, dims=5, seed=1):
    """Invented vectors with uneven spread, some of them repeated."""
    x = np.random.default_rng(seed).normal(3, np.arange(1, dims + 1), (n, dims)).round(2)
    return [(i, x[i if i % 10 else 0].tolist()) for i in range(n)]


def test_steps_and_finite_vectors(spark):
    rows = [(0, [0.5, -0.01]), (1, None), (2, [1.0, None]), (3, [NAN]), (4, [-INF]), (5, []), (6, [1e300])]
    found = vectors(spark, rows).select("vec_id", finite("v").alias("ok"), F.when(finite("v"), in_steps("v", 64, 7, 1000)).alias("s"))
    assert {r["vec_id"]: (r["ok"], r["s"]) for r in found.collect()} == {
        0: (True, [39, 6]), 1: (False, None), 2: (False, None), 3: (False, None), 4: (False, None), 5: (True, []), 6: (True, [1007])
    }


@pytest.mark.parametrize("shift", [0, 1_000_000])
def test_whitening_equals_numpy(spark, monkeypatch, shift):
    monkeypatch.setattr(whitening, "LEAST_ROWS", 7)  # many blocks
    odd = [(900, None), (901, [1.0, 2.0]), (902, [1.0, NAN, 0.0, 0.0, 0.0]), (None, [1.0] * 5), (7, [1.0] * 5)]
    table = vectors(spark, made() + odd).withColumn("s", F.when(finite("v"), in_steps("v", 64, shift)))
    found = whitening.whiten(table, "s", components=3).collect()

    kept = [np.floor(np.array(v) * 64).astype(int) + shift for _, v in made() + odd[3:]]
    x = np.unique(kept, axis=0)
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    variance, directions = np.linalg.eigh(centred.T @ centred / n)
    variance, directions = variance[::-1], directions[:, ::-1]
    assert len(found) == len(kept) and {r["n"] for r in found} == {n}
    for r in found:
        apart = n * (np.floor(np.array(r["row"]["v"]) * 64).astype(int) + shift) - sums
        assert r["deviation"] == (apart**2).sum()
        expected = apart / n @ directions[:, :3] / np.sqrt(variance[:3])
        assert np.allclose(np.abs(r["whitened"]), np.abs(expected), atol=1e-9)
        assert np.allclose(r["explained"], variance[:3] / variance.sum())
        assert r["identity_error"] < 1e-9


def test_whitening_without_variance(spark):
    same = vectors(spark, [(i, [1.0, 2.0]) for i in range(5)]).withColumn("s", in_steps("v"))
    found = whitening.whiten(same, "s").collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["explained"]) for r in found] == [(1, 0, [None, None], [0.0, 0.0])] * 5
    flat = vectors(spark, [(i, [float(i), 2.0]) for i in range(5)]).withColumn("s", in_steps("v"))
    assert {tuple(w is None for w in r["whitened"]) for r in whitening.whiten(flat, "s").collect()} == {(False, True)}
    assert whitening.whiten(same.limit(0), "s").count() == 0


def plain_clusters(rows, k, rounds, seed=1):
    """Assignments by comparing each vector with each centroid, in whole numbers."""
    hashed = sorted((i is None, hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), x) for i, x in rows)
    places = [list(x) for *_, x in hashed[:k]]
    distance = lambda x, c: sum((a - b) ** 2 for a, b in zip(x, c))
    nearest = lambda x: min(range(len(places)), key=lambda i: distance(x, places[i]))
    for _ in range(rounds):
        own = [nearest(x) for _, x in rows]
        for c in range(len(places)):
            members = [x for o, (_, x) in zip(own, rows) if o == c]
            if members:
                places[c] = [sum(column) // len(members) for column in zip(*members)]
    return [(i, c := nearest(x), distance(x, places[c]), tuple(places[c])) for i, x in rows]


@pytest.mark.parametrize("k, dims", [(6, 5), (3, 8), (400, 3)])
def test_clusters_equal_exact_ones(spark, monkeypatch, k, dims):
    monkeypatch.setattr(centroids, "BLOCK", 50)
    rows = [(i, [math.floor(x * 64) for x in v]) for i, v in made(dims=dims)]
    rows += [(None, [1] * dims), (3, [2] * dims), (3, [2] * dims), (1000, [40_000_000] * dims)]
    table = spark.createDataFrame([(*r, 5) for r in [*rows, (5, None)]], "vec_id bigint, v array<bigint>, cluster int")
    found = centroids.cluster(table, "v", "vec_id", k=k, rounds=3).collect()
    expected = plain_clusters(rows, k, 3)
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(((r["id"], r["cluster"], r["distance"], tuple(r["centroid"])) for r in found), key=key) == sorted(expected, key=key)
    assert {r["inertia"] for r in found} == {sum(e[2] for e in expected)}
    own = {c: sum(e[2] for e in expected if e[1] == c) for c in {e[1] for e in expected}}
    assert {r["cluster"]: r["cluster_inertia"] for r in found} == own


def test_most_vectors_are_known_by_their_cells():
    """Invented vectors in clear groups: cells decide, and agree with exact distances."""
    rng = np.random.default_rng(2)
    places = rng.integers(-900, 900, (9, 16))
    x = places[rng.integers(9, size=1000)] + rng.integers(-20, 21, (1000, 16))
    borders = centroids.cell_borders(x)
    cells = centroids.decode(centroids.encode(x, borders), 16)
    assert all((cells[:, j] == np.searchsorted(borders[j], x[:, j], "right")).all() for j in range(16))
    tables = centroids.distance_tables(borders, x.min(0), x.max(0), places)
    best, sure = centroids.nearest_by_cells(cells, tables)
    exact = centroids.squared_distances(x, places)
    assert (exact.argmin(1) == best)[sure].all() and sure.mean() > 0.99
    for bound, holds in zip(tables, (np.less_equal, np.greater_equal)):
        assert holds(sum(t[cells[:, j]] for j, t in enumerate(bound)), exact).all()


def test_no_vectors_give_no_clusters(spark):
    empty = spark.createDataFrame([], "vec_id bigint, v array<bigint>")
    assert centroids.cluster(empty, "v", "vec_id").collect() == []


def test_embedding_jobs_keep_all_vectors(spark, testdata):
    root = f"{testdata}/odd"
    rows = spark.read.parquet(f"{root}/embeddings.parquet").where(finite("embedding"))
    whitened = queries.whitened_embeddings(spark, root)
    assert whitened.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert whitened.count() == 16 * rows.count()
    clusters = queries.embedding_clusters(spark, root)
    expected = plain_clusters([(r["vec_id"], [math.floor(x * 64) for x in r["embedding"]]) for r in rows.where("size(embedding) = 64").collect()], 16, 3)
    sha = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    found = clusters.select("vec_id", "cluster", "distance", "centroid_sha256").collect()
    assert sorted(map(tuple, found)) == sorted((*e[:3], sha(e[3])) for e in expected)
