"""Language identification with a small bidirectional gated recurrent network over bytes.

The network reads a text's bytes in both directions and gives every position a probability for each language; a
document's probabilities are their mean. It is trained here by backpropagation through time, on a bounded sample of
labelled documents. Texts are read whole, in chunks of 128 bytes that are computed side by side.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawline.llm.words import text_bytes

HIDDEN = 8
CHUNK = 128
SIDE_BY_SIDE = 1024  # chunks computed at once
SAMPLE_DOCS = 200  # different labelled texts per language that the network is fitted on, at most
SAMPLE_CHARS = 1024  # characters of each, from a place that its hash gives
EPOCHS = 12
UNKNOWN = "und"
JUMBLED = "~jumbled"  # the network's class for text in no language
FLOOR = 0.01  # probability of all languages together below which a text is in none


@dataclass
class Network:
    """Weights of both directions. Rows are those of the update, reset and candidate gates, H each."""

    languages: list[str]
    enter: np.ndarray  # 2 x 3H x 256: what each byte adds
    again: np.ndarray  # 2 x 3H x H: what the last state adds
    leave: np.ndarray  # 2 x languages x H
    bias: np.ndarray  # languages x 1

    def weights(self) -> list[np.ndarray]:
        return [self.enter, self.again, self.leave, self.bias]


def _scores(net: Network, chunks: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Language scores, time x languages x chunks, for bytes given as time x chunks.

    Step t reads byte t forwards and the t-th last byte backwards. keep gets each step's values for training.
    """
    (steps, n), hidden = chunks.shape, net.again.shape[2]
    scores = np.empty((steps, len(net.languages), n), np.float32)
    scores[:] = net.bias
    state = np.zeros((2, hidden, n), np.float32)
    own, half = np.empty((2, 3 * hidden, n), np.float32), np.float32(0.5)
    for t in range(steps):
        ends = t, steps - 1 - t
        for d in (0, 1):
            np.take(net.enter[d], chunks[ends[d]], axis=1, out=own[d], mode="clip")
        past = net.again @ state
        gates = own[:, : 2 * hidden] + past[:, : 2 * hidden]
        np.tanh(gates, out=gates)
        gates *= half
        gates += half
        update, reset = gates[:, :hidden], gates[:, hidden:]
        new = reset * past[:, 2 * hidden :]
        new += own[:, 2 * hidden :]
        np.tanh(new, out=new)
        if keep is not None:
            keep.append((state, update, reset, new, past[:, 2 * hidden :]))
        state = state - new
        state *= update
        state += new
        for d in (0, 1):
            scores[ends[d]] += net.leave[d] @ state[d]
    if keep is not None:
        keep.append((state,))
    return scores


def _chances(scores: np.ndarray) -> np.ndarray:
    """Scores turned into probabilities, in place."""
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def _gradients(net: Network, chunks: np.ndarray, mask: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over positions, each labelled with its document's language."""
    keep: list = []
    error = _chances(_scores(net, chunks, keep))
    steps = len(chunks)
    error[:, label, np.arange(len(label))] -= 1
    error *= (mask / mask.sum())[:, None]
    again, leave = np.zeros_like(net.again), np.zeros_like(net.leave)
    entered = np.empty((2, steps, *keep[0][0].shape[1:]), np.float32).repeat(3, 2)
    back = np.zeros_like(keep[0][0])
    for t in range(steps - 1, -1, -1):
        state, update, reset, new, past = keep[t]
        wrong = np.stack([error[t], error[steps - 1 - t]])
        leave += wrong @ keep[t + 1][0].transpose(0, 2, 1)
        back = back + net.leave.transpose(0, 2, 1) @ wrong
        to_new = back * (1 - update) * (1 - new * new)
        to_update = back * (state - new) * update * (1 - update) * 2
        to_reset = to_new * past * reset * (1 - reset) * 2
        recurrent = np.concatenate([to_update, to_reset, to_new * reset], 1)
        again += recurrent @ state.transpose(0, 2, 1)
        entered[0, t], entered[1, steps - 1 - t] = np.concatenate([to_update, to_reset, to_new], 1)
        back = back * update + net.again.transpose(0, 2, 1) @ recurrent
    places = chunks.ravel()
    enter = np.array([[np.bincount(places, entered[d, :, row].ravel(), 256) for row in range(entered.shape[2])] for d in (0, 1)])
    return [enter, again, leave, error.sum((0, 2))[:, None]]


def _chunked(column: pa.Array, size: int = CHUNK) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes, and for each chunk its start, length and text."""
    data, offsets = text_bytes(column)
    sizes = np.diff(offsets)
    each = -(-sizes // size)
    text = np.repeat(np.arange(len(column)), each)
    start = offsets[:-1][text] + (np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)) * size
    return data, start, np.minimum(size, offsets[1:][text] - start), text


def _cut(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunks as time x chunks, padded with zero bytes, and a mask of the real positions."""
    place = np.arange(int(length.max()))[:, None]
    mask = place < length
    return np.where(mask, data[np.minimum(start + place, len(data) - 1)], 0), mask.astype(np.float32)


def train(texts: list[str], labels: list[str], hidden: int = HIDDEN, epochs: int = EPOCHS, seed: int = 17) -> Network:
    """Fit a network to labelled texts with Adam. The same texts give the same network."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    shape = lambda *size: rng.normal(0, 0.3, size).astype(np.float32)
    net = Network(languages, shape(2, 3 * hidden, 256), shape(2, 3 * hidden, hidden), shape(2, len(languages), hidden), np.zeros((len(languages), 1), np.float32))
    data, start, length, text = _chunked(pa.array(texts, pa.string()), CHUNK // 2)
    label = np.searchsorted(languages, labels)[text] if len(text) else text
    first, second = [[np.zeros_like(w) for w in net.weights()] for _ in range(2)]
    steps = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(start)), max(1, len(start) // 256)):
            if not len(rows):
                continue
            steps += 1
            rate = 0.02 / (1 + steps / 300)
            for weight, slope, m, v in zip(net.weights(), _gradients(net, *_cut(data, start[rows], length[rows]), label[rows]), first, second):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                weight -= (rate * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.99**steps)) + 1e-8)).astype(np.float32)
    return net


def document_chances(net: Network, column: pa.Array) -> np.ndarray:
    """The mean probability of each language over all positions of each text; zeros for an empty text."""
    data, start, length, text = _chunked(column)
    sums = np.zeros((len(column), len(net.languages)))
    order = np.argsort(-length, kind="stable")
    for i in range(0, len(order), SIDE_BY_SIDE):
        rows = order[i : i + SIDE_BY_SIDE]
        chunks, mask = _cut(data, start[rows], length[rows])
        pooled = np.einsum("tcn,tn->nc", _chances(_scores(net, chunks)), mask)
        np.add.at(sums, text[rows], pooled)
    return sums / np.maximum(np.bincount(text, length, len(column)), 1)[:, None]


def jumbled_copies(texts: list[str], seed: int = 17) -> list[str]:
    """Text in no language: of every four texts, one with its characters in random order and one of random characters."""
    rng, characters = np.random.default_rng(seed), list(string.ascii_letters + string.digits)
    return ["".join(rng.choice(characters, len(t)) if i % 2 else rng.permutation(list(t))) for i, t in enumerate(texts[::2])]


def excerpts(labelled: DataFrame, docs_per_language: int, chars: int) -> DataFrame:
    """Excerpts (lang, order, text) of different texts, the first ``docs_per_language`` of each language by their hash."""
    order = F.xxhash64("text")
    place = (1 + F.pmod(order, F.greatest(F.length("text") - chars, F.lit(1)))).cast("int")
    known = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    hashes = known.select("lang", order.alias("order")).distinct()
    ranked = hashes.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("order")))
    chosen = ranked.where(F.col("rank") <= docs_per_language).select("lang", "order")
    texts = known.select("lang", order.alias("order"), F.substring("text", place, F.lit(chars)).alias("text"))
    return texts.join(F.broadcast(chosen), ["lang", "order"], "left_semi").distinct()


def fit(labelled: DataFrame, docs_per_language: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS, jumbled: bool = False) -> Network | None:
    """A network fitted to a bounded sample of ``labelled`` (text, lang); None if there is nothing to learn from.

    At most ``docs_per_language`` different texts of each language, chosen by their hash, come to the driver, each
    as an excerpt of at most ``chars`` characters. Rows without a language or without letters teach nothing. With
    ``jumbled``, the network also learns to tell text in no language.
    """
    rows = sorted((r["lang"], r["order"], r["text"]) for r in excerpts(labelled, docs_per_language, chars).collect())
    texts, labels = [r[2] for r in rows], [r[0] for r in rows]
    mess = jumbled_copies(texts) if jumbled else []
    return train(texts + mess, labels + [JUMBLED] * len(mess)) if rows else None


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, net: Network | None) -> DataFrame:
    """``docs`` with lang_pred and score, read from text alone; all other columns are kept as they are.

    score is the mean probability of the predicted language over all bytes. A text that is null, empty or without
    letters, or any text if there is no network, is ``und`` with score 0. So is a text that a network which knows
    jumbled text gives less than ``FLOOR`` for all languages together. Columns named lang_pred or score are
    replaced. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            text, known = batch.column("_doc").field("text"), batch.column("_known").to_numpy(zero_copy_only=False)
            if own is None or not known.any():
                names, scores = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            else:
                chances = document_chances(own, text)
                if JUMBLED in own.languages:
                    chances[:, own.languages.index(JUMBLED)] = 0
                    known = known & (chances.sum(1) >= FLOOR)
                names = np.where(known, np.array(own.languages, object)[chances.argmax(1)], UNKNOWN)
                scores = np.where(known, np.minimum(chances.max(1), 1.0), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("_doc"), pa.array(names, pa.string()), pa.array(scores)], ["_doc", "lang_pred", "score"])

    wrapped = docs.select(F.struct("*").alias("_doc"), has_letter(F.col("text")).alias("_known"))
    kind = wrapped.schema["_doc"].dataType.simpleString()
    found = wrapped.mapInArrow(work, f"_doc {kind}, lang_pred string, score double")
    return found.select(*[F.col("_doc")[c].alias(c) for c in docs.columns if c not in ("lang_pred", "score")], "lang_pred", "score")
