"""The corpus pipeline end to end: what each stage must take out, and what it must keep."""

from collections import Counter

import corpus_pipeline
from drawline.llm import decontamination, near_duplicates, queries


def test_whole_run(spark, testdata):
    root = f"{testdata}/odd"
    docs = queries.documents(spark, root)
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    found = corpus_pipeline.run(spark, root)
    assert found.columns == [*docs.columns, "shard", "slot"]
    rows = found.collect()
    assert {tuple(r)[: len(docs.columns)] for r in rows} <= {tuple(r) for r in docs.collect()}
    assert len(rows) > 0.3 * docs.count() and all(any(c.isalpha() for c in r["text"]) for r in rows)
    assert max(Counter(r["doc_id"] for r in rows).values()) <= 2

    left = found.select(docs.columns).distinct()
    assert decontamination.benchmark_hits(left, benchmark).where("n_hit > 0").count() == 0
    groups = near_duplicates.near_duplicates(left).collect()
    assert len({r["component_id"] for r in groups}) == len(groups)

    sizes = Counter(r["shard"] for r in rows)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    assert len({(r["shard"], r["slot"]) for r in rows}) == len(rows)
