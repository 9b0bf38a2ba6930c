"""Packed sequences: whole documents, no gaps, and close to the fewest sequences possible."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from drawline.llm import packing, queries
from tests.llm.made import odd_texts, table


def sequences(rows, length, capacity):
    """The fill of each sequence, after checking that its items follow each other without gaps."""
    by_id = defaultdict(list)
    for r in rows:
        by_id[r["sequence_id"]].append((r["offset"], r[length]))
    for items in by_id.values():
        items.sort()
        assert [at for at, _ in items] == np.cumsum([0, *(n for _, n in items)])[:-1].tolist()
    fill = [sum(n for _, n in items) for items in by_id.values()]
    assert max(fill) <= capacity
    return fill


def test_best_fit_takes_the_fullest_bin_with_room():
    bins, offsets, fill = packing.best_fit(np.array([3, 6, 4, 5, 2]), 10)
    assert fill.tolist() == [10, 10] and bins.tolist() == [1, 0, 0, 1, 1] and offsets.tolist() == [5, 0, 6, 0, 8]


@pytest.mark.parametrize("group_size, merged", [(10_000, 32), (40, 3), (25, 2)])
def test_items_are_packed_once_and_tightly(spark, monkeypatch, group_size, merged):
    monkeypatch.setattr(packing, "MERGED", merged)
    rng = np.random.default_rng(5)
    sizes = np.concatenate([rng.integers(1, 101, 500), rng.integers(51, 101, 300), [1, 100, 100]]).tolist()
    items = spark.createDataFrame([(i // 2, s, 7, "x") for i, s in enumerate(sizes)], "id int, n int, offset int, bin string")
    found = packing.pack(items, "n", 100, group_size=group_size).collect()
    assert sorted((r["id"], r["n"], r["bin"]) for r in found) == sorted((i // 2, s, "x") for i, s in enumerate(sizes))
    fill = sequences(found, "n", 100)
    assert sum(2 * f <= 100 for f in fill) <= 1
    assert len(fill) <= 1.02 * max(sum(sizes) / 100, sum(s > 50 for s in sizes)) + len(sizes) / group_size


def test_items_that_cannot_be_packed(spark):
    items = spark.createDataFrame([(1, 0)], "id int, n int")
    assert packing.pack(items.limit(0), "n", 5).collect() == []
    with pytest.raises(Exception, match="item without a place"):
        packing.pack(items, "n", 5)


def test_documents_are_cut_only_if_too_long(spark, testdata):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    root = f"{testdata}/odd"
    made = table(spark, odd_texts(), [None, 1, 1, *range(3, len(odd_texts()))])
    runs = [
        (queries.documents(spark, root), queries.packed_sequences(spark, root), 2048),
        (made, packing.pack_documents(made, path, capacity=64), 64),
    ]
    for docs, packed, capacity in runs:
        expected = []
        for r in docs.select("doc_id", "text").collect():
            ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0]
            first = len(ids) % capacity or capacity
            cuts = [0, *range(first, len(ids) + 1, capacity)]
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                expected.append((r["doc_id"], i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
        rows = packed.collect()
        key = lambda r: (r[0] is None, *(x or 0 for x in r))
        assert sorted((tuple(r)[:5] for r in rows), key=key) == sorted(expected, key=key)
        assert len(sequences(rows, "length", capacity)) <= 1.01 * sum(e[3] for e in expected) / capacity + 1
    assert packing.pack_documents(made.limit(0), path).collect() == []
