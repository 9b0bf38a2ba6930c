import random
from collections import defaultdict

from drawline.llm import queries
from drawline.llm.decontamination import benchmark_hits, without_benchmark
from drawline.llm.line_dedup import keep_bitmaps, without_repeated_lines
from tests.llm.made import FOLD, odd_texts, sha, table, words

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_lines(rows, min_chars=20, min_docs=3):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(FOLD)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def test_repeated_lines_equal_a_plain_version(spark, testdata):
    root = f"{testdata}/odd"
    rows = [tuple(r) for r in queries.documents(spark, root).select("doc_id", "text").collect()]
    found = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for r in queries.repeated_lines(spark, root).collect()}
    assert found == plain_lines(rows)


def test_long_documents_and_odd_texts(spark):
    rng = random.Random(2)
    pool = [f"  This is shared Line number {i} État" for i in range(150)] + ["short", "", "état ÉTAT of a line that differs", "état état of a line that differs"]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.choice([1, 5, 700]))) for _ in range(30)] + odd_texts()
    docs = table(spark, texts)
    out = without_repeated_lines(docs)
    assert out.columns == [*docs.columns, "n_lines", "n_dropped"]
    found = {r["doc_id"]: (r["n_lines"], r["n_dropped"], sha(r["text"] or "")) for r in out.collect()}
    assert found == plain_lines(list(enumerate(texts)))
    assert without_repeated_lines(table(spark, [])).count() == 0


def test_a_line_in_every_document_is_split_among_tasks(spark):
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {name: spark.conf.get(name) for name in low}
    try:
        for name, value in low.items():
            spark.conf.set(name, value)
        maps = keep_bitmaps(table(spark, [f"a line that every document has\nand one of its own, number {i}" for i in range(4000)]))
        assert len(maps.collect()) == 3999
        assert "SortMergeJoin(skew=true)" in maps._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def plain_hits(text, items, window=10):
    own, hit, named = words(text, WORD), set(), set()
    places = defaultdict(list)
    for i, w in enumerate(own):
        places[w].append(i)
    for item, passage in items:
        other = words(passage, WORD)
        n = min(window, len(other))
        for k in range(len(other) - n + 1 if other else 0):
            for i in places[other[k]]:
                if own[i : i + n] == other[k : k + n]:
                    hit.update(range(i, i + n))
                    named.add(str(item))
    return len(own), len(hit), sorted(named)


def test_benchmark_hits_equal_a_plain_search(spark, testdata):
    root = f"{testdata}/odd"
    items = [tuple(r) for r in spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text").collect()]
    rows = {r["doc_id"]: r["text"] for r in queries.documents(spark, root).collect()}
    hits = 0
    for r in queries.benchmark_contamination(spark, root).collect():
        n, hit, named = plain_hits(rows[r["doc_id"]], items)
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) == (n, hit, len(named), sha(",".join(named)))
        hits += r["contaminated"]
    assert hits


def test_blocks_short_items_and_overlaps(spark):
    rng = random.Random(6)
    pick = lambda n: " ".join(rng.choice("a b c dd Ee f1 ü g-h".split()) for _ in range(n))
    texts = [pick(rng.choice([0, 3, 40, 300])) for _ in range(60)] + odd_texts()
    items = [(i % 9, pick(rng.choice([1, 2, 4, 10, 14])) if i else None) for i in range(12)] + [(99, texts[20][:80])]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    docs = table(spark, texts)
    for how in ({}, {"block_bytes": 60}):
        found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in benchmark_hits(docs, benchmark, window=4, **how).collect()}
        assert found == {i: plain_hits(t, items, 4) for i, t in enumerate(texts)}
    clean = without_benchmark(docs, benchmark, window=4)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, t in enumerate(texts) if not plain_hits(t, items, 4)[1]}
    assert benchmark_hits(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert benchmark_hits(docs.limit(0), benchmark).count() == 0
