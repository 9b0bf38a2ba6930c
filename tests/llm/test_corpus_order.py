"""Shards, mixtures, fingerprints, token files and languages."""

import json
import math
import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from drawline.llm import language, mixture, queries, shards, token_files
from drawline.llm.order_minhash import fingerprint, likeness, spliced
from drawline.llm.words import mix
from tests.llm.made import odd_texts, sha, table, words


def documents(spark, root):
    return {r["doc_id"]: r for r in queries.documents(spark, root).collect()}


def test_shards_hold_all_rows_evenly(spark):
    docs = table(spark, odd_texts() * 20, [None, 1, *range(2, 20 * len(odd_texts()))])
    out = shards.shuffle_into_shards(docs, shards=7, bucket_bytes=200_000)
    rows = out.collect()
    assert out.columns == [*docs.columns, "shard", "slot"]
    assert Counter(r[: len(docs.columns)] for r in map(tuple, rows)) == Counter(map(tuple, docs.collect()))
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1
    assert shards.shuffle_into_shards(table(spark, [])).count() == 0


def test_shard_job(spark, testdata):
    docs = documents(spark, root := f"{testdata}/odd")
    rows = queries.shuffled_shards(spark, root).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        i: (len((d["text"] or "").encode()) + 1, zlib.crc32((d["text"] or "").encode())) for i, d in docs.items()
    }
    assert {(r["law"], r["grown_shard"]) for r in rows} == {("rows", None)}
    sizes = Counter(r["shard"] for r in rows)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Targets by resharing the excess until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, left = dict.fromkeys(order, 0.0), share * sum(sizes.values())
    while left > 1e-6:
        open_ = [s for s in order if target[s] < most * sizes[s]]
        total = sum(weight[s] for s in open_)
        more = {s: min(most * sizes[s] - target[s], left * weight[s] / total) for s in open_}
        target = {s: target[s] + more.get(s, 0) for s in order}
        left -= sum(more.values())
    return target


def test_mixture_meets_its_targets(spark, testdata):
    root = f"{testdata}/odd"
    docs = documents(spark, root)
    rows = queries.source_mixture(spark, root).collect()
    assert len(rows) == len(docs)
    size, taken, target, longest = Counter(), Counter(), {}, Counter()
    for r in rows:
        s = docs[r["doc_id"]]["source"]
        assert r["size"] == len(words(docs[r["doc_id"]]["text"])) and r["taken"] <= 2 * r["size"]
        size[s] += r["size"]
        taken[s] += r["taken"]
        target[s] = r["target"]
    want = plain_targets(size)
    for s in size:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - target[s]) <= max(20, 0.01 * target[s])
    again = queries.source_mixture(spark, root).collect()
    assert {(r["doc_id"], r["taken"]) for r in rows} == {(r["doc_id"], r["taken"]) for r in again}


@pytest.mark.parametrize("seed", range(8))
def test_a_draw_keeps_words_and_documents(seed):
    """Also where one document is longer than many others together, and may be left to the end."""
    rng = np.random.default_rng(seed)
    size = np.concatenate([rng.integers(0, 400, 3000), [0, 0, 20_000]]).astype(np.int64)
    rng.shuffle(size)
    chance = np.full(len(size), rng.uniform(0.1, 0.9))
    flown = mixture.fly(size, chance, rng)
    assert ((flown > 0) & (flown < 1)).sum() <= 2
    assert flown.sum() == pytest.approx(chance.sum()) and flown @ size == pytest.approx(chance @ size)
    landed = mixture.land(size, flown)
    assert set(landed) <= {0.0, 1.0}
    assert abs(landed.sum() - chance.sum()) <= 1 and abs(landed @ size - chance @ size) <= 1


def test_landing_of_few_documents():
    """With nothing to exchange, a document changes sides if that brings the words nearer."""
    assert mixture.land(np.array([10]), np.array([0.4])).tolist() == [0.0]
    assert mixture.land(np.array([10, 10]), np.array([0.7, 0.8])).sum() in (1, 2)
    assert mixture.land(np.array([5, 7]), np.array([1.0, 0.0])).tolist() == [1.0, 0.0]


def test_mixed_documents_repeat(spark):
    docs = table(spark, odd_texts() * 3)
    copies = {r["doc_id"]: r["copies"] for r in mixture.mixture(docs).collect()}
    out = mixture.mixed(docs)
    assert out.columns == docs.columns
    assert Counter(r["doc_id"] for r in out.collect()) == Counter({i: n for i, n in copies.items() if n})
    assert mixture.mixed(table(spark, [])).count() == 0


def test_fingerprints_of_edited_texts(spark, testdata):
    root = f"{testdata}/odd"
    docs = sorted(documents(spark, root).values(), key=lambda r: r["doc_id"])
    found = {r["doc_id"]: r for r in queries.edit_fingerprints(spark, root).collect()}
    assert len(found) == len(docs)
    by_text = defaultdict(set)
    for r, after in zip(docs, docs[1:] + docs[:1]):
        own, edited = r["text"] or "", spliced(r["text"] or "", after["text"] or "")
        got = found[r["doc_id"]]
        by_text[own].add(got["fingerprint"])
        assert (got["n_chars"], got["edited_sha256"]) == (len(own), sha(edited))
        assert got["near_next"] == pytest.approx(likeness(fingerprint(own), fingerprint(after["text"] or "")))
    assert all(len(prints) == 1 for prints in by_text.values())
    long = [r for r in found.values() if r["n_chars"] > 400]
    assert sum(r["near_edited"] > r["near_next"] for r in long) > 0.95 * len(long)


def plain_fingerprint(text):
    """For each slot, the two smallest numbered 8-byte runs that fall into it, hashed in the order of the text."""
    whole, odd, mask = text.encode().ljust(8, b"\0"), 0x9E3779B97F4A7C15, 2**64 - 1
    one = lambda x: int(mix(np.array([x & mask], np.uint64))[0])
    slots, seen = defaultdict(list), Counter()
    for place in range(len(whole) - 7):
        run = (int.from_bytes(whole[place : place + 8], "big") * odd & mask) >> 24
        value = one(run * odd + seen[run])
        seen[run] += 1
        slots[value >> 59].append((value, place))
    out = []
    for slot in range(32):
        first = sorted(sorted(slots[slot])[:2], key=lambda x: x[1])
        out.append(one(first[0][0] * odd + first[-1][0]) >> 32 | 1 if first else 0)
    return out


@pytest.mark.parametrize("text", ["a", "abcabcabcabcabcabc", "short text", "ab" * 400, " ".join(f"word{i * i % 97}" for i in range(300))])
def test_fingerprints_equal_plain_ones(text):
    assert fingerprint(text).tolist() == plain_fingerprint(text)


def test_order_matters_to_fingerprints():
    text = " ".join(f"word{i * 7919 % 1000}" for i in range(400))
    half = len(text) // 2
    assert likeness(fingerprint(text), fingerprint(text)) == 1
    assert likeness(fingerprint(text), fingerprint(text[half:] + text[:half])) < 0.8
    assert likeness(fingerprint(text), fingerprint(text[:300] + "x" + text[301:])) > 0.8
    for t in odd_texts():
        fingerprint(t or "")


def test_token_files_round_trip(spark, testdata):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    root = f"{testdata}/odd"
    found = {r["doc_id"]: r for r in queries.token_ids(spark, root).collect()}
    start = 0
    for i, r in sorted(documents(spark, root).items()):
        ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_token_files_of_a_large_vocabulary(spark, tmp_path):
    """Ids above 65,535, from a tokenizer file whose ids all begin at 20,000."""
    tokenizers = pytest.importorskip("tokenizers")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        made = json.load(file)
    made["model"]["vocab"] = {token: i + 20_000 for token, i in made["model"]["vocab"].items()}
    made["added_tokens"] = [t | {"id": t["id"] + 20_000} for t in made["added_tokens"]]
    # The numbers before are taken by entries that no text has.
    made["model"]["vocab"] |= {f"unused {i}": i for i in range(20_000)}
    path = tmp_path / "large.json"
    path.write_text(json.dumps(made))
    tokenizer = tokenizers.Tokenizer.from_file(str(path))
    texts, folder = [*odd_texts(), "uncharacteristically bureaucratic Schadenfreude"], f"file://{tmp_path}/tokens"
    expected = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    assert max(map(max, expected)) > 65_535
    parts = token_files.write_tokens(table(spark, texts), folder, str(path))
    found = {r["doc_id"]: r["ids_crc32"] for r in token_files.read_tokens(parts, folder).collect()}
    assert found == {i: zlib.crc32(struct.pack(f"<{len(x)}I", *x)) for i, x in enumerate(expected)}


def test_added_tokens_in_texts():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    end = "<|endoftext|>"
    texts = [f"end {end} more", end, end * 2, f"a  {end}  b\n{end}\n", "cut <|endof", "text|> here", f"é{end}é", "", f"x{end}", f"{end}'s it", "plain words"]
    tokenizer = tokenizers.Tokenizer.from_file(path)
    assert 50256 in tokenizer.encode(texts[0], add_special_tokens=False).ids
    own = token_files.Encoder(path)
    for whole in (False, True):
        own.whole = whole
        found = [(ids.tolist(), counts.tolist()) for ids, counts in own.encode(pa.array(texts))]
        expected = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert sum((f[0] for f in found), []) == sum(expected, [])
        assert sum((f[1] for f in found), []) == [len(ids) for ids in expected]


def test_languages_of_held_out_documents(spark, testdata):
    root = f"{testdata}/sf0.01"
    docs = documents(spark, root)
    rows = queries.document_languages(spark, root).collect()
    assert len(rows) == len(docs)
    held = [r for r in rows if r["held_out"]]
    assert {r["doc_id"] for r in held} == {i for i in docs if zlib.crc32(str(i).encode()) % 4 == 2}
    assert sum(r["lang_pred"] == docs[r["doc_id"]]["lang"] for r in held) > 0.97 * len(held)
    assert all(0 <= r["score"] <= 1 for r in rows)


def plain_chances(net, text):
    """Probabilities per byte of one text, one gated unit and byte at a time in each direction."""
    sigmoid, data, states = lambda x: (math.tanh(x) + 1) / 2, text.encode(), []
    hidden = net.again.shape[2]
    for d, order in enumerate((data, data[::-1])):
        state, own = np.zeros(hidden), []
        for byte in order:
            past, entered = net.again[d].astype(float) @ state, net.enter[d][:, byte].astype(float)
            new = []
            for h in range(hidden):
                update, reset = (sigmoid(entered[g * hidden + h] + past[g * hidden + h]) for g in (0, 1))
                candidate = math.tanh(entered[2 * hidden + h] + reset * past[2 * hidden + h])
                new.append(update * state[h] + (1 - update) * candidate)
            state = np.array(new)
            own.append(state)
        states.append(own if d == 0 else own[::-1])
    scores = np.array([net.leave[0] @ a + net.leave[1] @ b + net.bias[:, 0] for a, b in zip(*states)])
    return np.exp(scores) / np.exp(scores).sum(1, keepdims=True)


def test_network_equals_a_plain_one_and_its_gradients_hold():
    net = language.train(["the cat and the dog " * 5, "der Hund und die Katze " * 5], ["en", "de"], epochs=3)
    texts = ["a small test", "ein Versuch!"]
    chunks = np.array([list(t.encode()) for t in texts]).T
    chances = language._chances(language._scores(net, chunks))
    assert all(np.allclose(chances[:, :, i], plain_chances(net, t), atol=1e-4) for i, t in enumerate(texts))

    label, mask, rng = np.array([1, 0]), np.ones(chunks.shape, np.float32), np.random.default_rng(3)
    loss = lambda: -np.log(language._chances(language._scores(net, chunks))[:, label, np.arange(2)].astype(float)).mean()
    for weight, slope in zip(net.weights(), language._gradients(net, chunks, mask, label)):
        way = (rng.choice([-1, 1], weight.shape) * 0.01).astype(np.float32)
        kept = weight.copy()
        ends = []
        for sign in (1, -1):
            weight[...] = kept + sign * way
            ends.append(loss())
        weight[...] = kept
        assert (ends[0] - ends[1]) / 2 == pytest.approx((slope * way).sum(), rel=0.03, abs=2e-5)


def test_language_of_odd_texts(spark):
    docs = table(spark, odd_texts())
    net = language.train(["the cat and the dog " * 20, "der Hund und die Katze " * 20], ["en", "de"], epochs=40)
    out = language.identify(docs, net)
    assert out.columns == [*docs.columns, "lang_pred", "score"]
    found = {r["doc_id"]: r["lang_pred"] for r in out.collect()}
    assert all((found[i] == "und") == (not any(c.isalpha() for c in t or "")) for i, t in enumerate(odd_texts()))
    assert language.fit(docs.where("lang is null")) is None
    assert {r["lang_pred"] for r in language.identify(docs, None).collect()} == {"und"}


def test_jumbled_text_is_in_no_language(spark, testdata):
    """The junk is made up for the test: random letters, and random letters and digits."""
    docs = queries.documents(spark, f"{testdata}/sf0.01")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == queries.HOLD_OUT
    net = language.fit(docs.where(~held_out), jumbled=True)
    clean = docs.where(held_out & language.has_letter(F.col("text")))
    short = clean.withColumn("text", F.substring_index("text", " ", 3)).where(language.has_letter(F.col("text")))
    for kept in (clean, short):
        assert language.identify(kept, net).where("lang_pred = 'und'").count() == 0
    rng = random.Random(4)
    junk = ["".join(rng.choices(letters, k=300)) for letters in ("abcdefghijklmnopqrstuvwxyz    ", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123") for _ in range(50)]
    assert language.identify(table(spark, junk), net).where("lang_pred = 'und'").count() > 70


def test_language_sample_holds_different_texts(spark):
    texts = [f"text number {i}" for i in range(6)]
    sample = language.excerpts(table(spark, [t for t in texts for _ in range(40)]), 6, 100)
    assert sorted(r["text"] for r in sample.collect()) == texts
