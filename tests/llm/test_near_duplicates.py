import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from drawline.llm.near_duplicates import _fingerprints, _node_sets, _sets, _shared, keep_one_of_each, near_duplicates, signatures
from drawline.llm.scratch import Scratch
from tests.llm.made import odd_texts, table, words


def plain_groups(rows, n, similarity):
    """Component per document by comparing all pairs."""
    sets = [frozenset(tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))) if (w := words(t)) else frozenset() for _, t in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 1000 * both >= round(1000 * similarity) * len(sets[i] | sets[j]) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return {(i, len(s), min(rows[k][0] for k in range(len(rows)) if root[k] == r)) for (i, _), s, r in zip(rows, sets, root)}


def edited_copies(seed, copies=60, words_=120):
    """An invented text and copies of it with up to twelve changed words: some are alike, some only through others."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(900)}" for _ in range(words_)]
    out = []
    for _ in range(copies):
        own = base[: rng.randrange(max(1, words_ - 15), words_ + 1)]
        for _ in range(rng.randrange(12)):
            own[rng.randrange(len(own))] = f"x{rng.randrange(10**6)}"
        out.append(" ".join(own))
    return out


@pytest.mark.parametrize("n, similarity", [(4, 0.85), (5, 0.8)])
def test_groups_equal_those_of_all_pairs(spark, n, similarity):
    texts = edited_copies(1) + edited_copies(2, 40, 30) + edited_copies(3, 40, 9) + odd_texts()
    rows = list(zip(random.Random(4).sample(range(1000), len(texts)), texts))
    found = near_duplicates(table(spark, texts, [i for i, _ in rows]), n, similarity).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == plain_groups(rows, n, similarity)


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(5)
    for size in [3, 6, 7, 12, 20, 45, 200, 900]:
        for _ in range(60):
            a = rng.integers(0, 2**64, size, np.uint64)
            gone = int(rng.integers(0, size * 0.15 + 1))
            b = np.concatenate([a[gone:], rng.integers(0, 2**64, int(rng.integers(0, 3)), np.uint64)])
            both = len(np.intersect1d(a, b))
            if both >= 0.85 * (len(a) + len(b) - both) and both < max(len(a), len(b)):
                assert np.intersect1d(signatures(np.sort(a), 0.85), signatures(np.sort(b), 0.85)).size


def test_texts_of_one_template_rarely_share_a_signature():
    """Made-up notices that differ in two numbers only, and yet in too many shingles to be similar."""
    rng = random.Random(1)
    texts = [f"your order from our shop will arrive on day {rng.randrange(10**6)} at {rng.randrange(10**6)}" for _ in range(2000)]
    groups = Counter()
    for own in _sets(pa.array(texts), 4):
        groups.update(set(signatures(own, 0.85).tolist()))
    assert sum(n * (n - 1) // 2 for n in groups.values()) < len(texts)


def test_shared_signatures_where_one_is_in_a_third_of_all_rows(spark):
    rng = random.Random(3)
    rows = [(7, n) for n in range(2000)] + [(rng.randrange(100, 4000), rng.randrange(5000)) for _ in range(4000)]
    rows += rng.choices(rows, k=500)
    nodes = defaultdict(set)
    for signature, node in rows:
        nodes[signature].add(node)
    signed = spark.createDataFrame(rows, "signature long, node long").repartition(5)
    found = [tuple(r) for r in _shared(signed, Scratch(spark)).collect()]
    assert len(found) == len(set(found))
    assert set(found) >= {(s, n) for s, own in nodes.items() if len(own) > 1 for n in own}
    # A frequent signature may stay though only one node has it.
    assert set(found) <= set(rows) and sum(len(nodes[s]) == 1 for s, _ in found) <= 1000


def test_one_document_of_each_group_stays(spark):
    texts = odd_texts()
    ids = [None, 5, 5, *range(10, 7 + len(texts))]
    docs = table(spark, texts, ids).union(table(spark, texts[3:4], [10]))
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sum(words(r["text"]) == words(texts[3]) for r in kept.collect()) == 1
    assert {r["text"] for r in kept.collect()} >= {None, "", " \n\t "}


def test_empty_table(spark):
    assert near_duplicates(table(spark, [])).count() == 0
    assert keep_one_of_each(table(spark, [])).count() == 0


def test_sets_and_signatures_come_in_even_parts(spark):
    """Shuffles take one part at a time, so none may hold much more than its share."""
    rng = random.Random(7)
    docs = table(spark, [" ".join(f"w{rng.randrange(10**6)}" for _ in range(3000)) for _ in range(8)])
    prints = _fingerprints(docs, 4, 0.85)
    sets = _node_sets(docs, prints.select("row", "node"), 4)
    for rows, name in [(prints, "signatures"), (sets, "shingles")]:
        parts = [[x for r in rows.select(c).collect() for x in r[0]] for c in rows.columns if c.startswith(name)]
        assert max(map(len, parts)) < 0.3 * sum(map(len, parts))
        assert len(set().union(*parts)) == sum(map(len, parts))
    assert sum(map(len, parts)) == 8 * 2997
