"""What all corpus operators owe to the tables they are given: clashing columns, null and repeated ids, no rows."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from drawline.llm import decontamination, language, line_dedup, mixture, near_duplicates, order_minhash, personal_data, secret_scan, shards, token_files
from tests.llm.made import odd_texts, table

NAMES = ["_row", "_keep", "_copies", "_doc", "doc", "keep", "left", "copies", "bucket", "place"]


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([("a", "seven words that no text here has got")], "item_id string, text string")


def test_columns_come_back_whatever_their_names(spark, benchmark):
    docs = table(spark, odd_texts()).select("*", *[F.lit(i).alias(name) for i, name in enumerate(NAMES)])
    network = language.train(["the cat and the dog " * 20, "der Hund und die Katze " * 20], ["en", "de"], epochs=2)
    rows = Counter(map(tuple, docs.collect()))
    for found, whole in [
        (shards.shuffle_into_shards(docs), True),
        (mixture.mixed(docs), False),
        (line_dedup.without_repeated_lines(docs, min_docs=10**6), True),
        (decontamination.without_benchmark(docs, benchmark), True),
        (near_duplicates.keep_one_of_each(docs), False),
        (language.identify(docs, network), True),
    ]:
        assert found.columns[: len(docs.columns)] == docs.columns
        own = Counter(map(tuple, found.select(docs.columns).collect()))
        assert own == rows if whole else own.keys() <= rows.keys()


def test_no_rows(spark, tmp_path):
    docs, path = table(spark, []), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = f"file://{tmp_path}/tokens"
    assert order_minhash.fingerprints_with_edits(docs).collect() == []
    assert language.identify(docs, language.fit(docs)).collect() == []
    assert secret_scan.find_secrets(docs).collect() == []
    assert personal_data.find_personal_data(docs).collect() == []
    assert token_files.read_tokens(token_files.write_tokens(docs, folder, path), folder).collect() == []


def test_null_and_repeated_ids(spark, tmp_path):
    texts, ids = ["first text", "second text", "third text", None], [None, 4, 4, None]
    docs, path = table(spark, texts, ids), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert Counter(r["doc_id"] for r in order_minhash.fingerprints_with_edits(docs).collect()) == Counter(ids)
    folder = f"file://{tmp_path}/tokens"
    found = token_files.read_tokens(token_files.write_tokens(docs, folder, path), folder).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [None, None, 4, 4]
    assert [r["start"] for r in found] == [sum(r["n_tokens"] for r in found[:i]) for i in range(4)]
    (alone,) = order_minhash.fingerprints_with_edits(docs.where("text = 'first text'")).collect()
    assert alone["near_next"] == 1.0 and alone["n_chars"] == 10
