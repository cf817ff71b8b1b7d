"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads short stretches of a text's bytes forwards and backwards and
gives every position a probability for each language; the text gets the
language with the highest mean over all its positions. It is trained in NumPy
by backpropagation through time, on one excerpt each of a sample of different
labelled texts, whose number for each language is a parameter. An excerpt may lie
anywhere in its text. Every whole text is then read.

A text that is null or has no letter is ``und`` with score 0. Repeated rows are
judged alike. Without any labelled text, every document is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .packed import annotate, column_bytes
from .storage import read_documents

UNITS = 8
STRETCH = 96       # bytes that are read in one go
EXCERPT = 4 * STRETCH  # characters of a labelled text that training may read
SAMPLE = 3000      # labelled texts of each language to learn from, at most
STEPS, BATCH = 500, 128
RATE = 0.02


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Direction:
    """One gated recurrent layer: input rows by byte, and recurrent weights,
    each for the update gate, the reset gate and the candidate."""

    inputs: np.ndarray
    weights: np.ndarray

    def forward(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The states for ``codes`` (time, sequence)."""
        units = UNITS
        state = np.zeros((codes.shape[1], units), np.float32)
        states = np.empty((*codes.shape, units), np.float32)
        for t, row in enumerate(codes):
            x, h = self.inputs[row], state @ self.weights
            gates = sigmoid(x[:, :2 * units] + h[:, :2 * units])
            update, reset = gates[:, :units], gates[:, units:]
            new = np.tanh(x[:, 2 * units:] + reset * h[:, 2 * units:])
            if keep is not None:
                keep.append((state, update, reset, h[:, 2 * units:], new))
            state = new + update * (state - new)
            states[t] = state
        return states

    def backward(self, codes: np.ndarray, keep: list, given: np.ndarray) -> list[np.ndarray]:
        inputs, weights = np.zeros_like(self.inputs), np.zeros_like(self.weights)
        after = np.zeros_like(given[0])
        for t in reversed(range(len(codes))):
            state, update, reset, inner, new = keep[t]
            d = given[t] + after
            d_new = d * (1 - update) * (1 - new * new)
            d_update = d * (state - new) * update * (1 - update)
            d_reset = d_new * inner * reset * (1 - reset)
            np.add.at(inputs, codes[t], np.concatenate([d_update, d_reset, d_new], 1))
            d_inner = np.concatenate([d_update, d_reset, d_new * reset], 1)
            weights += state.T @ d_inner
            after = d * update + d_inner @ self.weights.T
        return [inputs, weights]


@dataclass
class Network:
    languages: list[str]
    forwards: Direction
    backwards: Direction
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, codes: np.ndarray, kept: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """For each position: the probabilities of the languages, and both states."""
        one, other = kept or (None, None)
        states = np.concatenate([self.forwards.forward(codes, one), self.backwards.forward(codes[::-1], other)[::-1]], 2)
        value = np.exp(np.clip(states @ self.output + self.bias, -30, 30))
        return value / value.sum(2, keepdims=True), states


def train(texts: list[bytes], labels: list[str], steps: int = STEPS, seed: int = 7) -> Network:
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    new = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    net = Network(languages, *[Direction(new(256, 3 * UNITS), new(UNITS, 3 * UNITS)) for _ in range(2)],
                  new(2 * UNITS, len(languages)), np.zeros(len(languages), np.float32))
    values = [net.forwards.inputs, net.forwards.weights, net.backwards.inputs, net.backwards.weights, net.output, net.bias]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    groups = [np.flatnonzero(target == k) for k in range(len(languages))]
    for step in range(1, steps + 1):
        # Languages take equal shares of a batch, and a text gives any part of it.
        picked = [rng.choice(groups[k % len(groups)]) for k in range(BATCH)]
        codes = np.zeros((STRETCH, BATCH), np.uint8)
        for k, i in enumerate(picked):
            start = rng.integers(max(1, len(texts[i]) - STRETCH + 1))
            part = np.frombuffer(texts[i][start:start + STRETCH], np.uint8)
            codes[:len(part), k] = part
        kept = ([], [])
        found, states = net.probabilities(codes, kept)
        found[:, np.arange(BATCH), target[picked]] -= 1
        error = found * (codes > 0)[:, :, None] / (STRETCH * BATCH)
        back = error @ net.output.T
        slopes = [*net.forwards.backward(codes, kept[0], back[:, :, :UNITS]),
                  *net.backwards.backward(codes[::-1], kept[1], back[::-1, :, UNITS:]),
                  np.tensordot(states, error, ((0, 1), (0, 1))), error.sum((0, 1))]
        for value, slope, m, s in zip(values, slopes, mean, square, strict=True):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope * slope - s)
            value -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return net


def predict(column: pa.Array, net: Network) -> list[pa.Array]:
    """The language of each text and its mean probability over all positions."""
    data, at = column_bytes(column)
    size = np.diff(at)
    pieces = -(-size // STRETCH)
    doc = np.repeat(np.arange(len(size)), pieces)
    start = at[doc] + STRETCH * (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    total = np.zeros((len(size), len(net.languages)))
    for k in range(0, len(doc), 2048):
        place = start[k:k + 2048] + np.arange(STRETCH)[:, None]
        inside = place < at[doc[k:k + 2048] + 1]
        found, _ = net.probabilities(np.where(inside, data[np.minimum(place, len(data) - 1)], 0).astype(np.uint8))
        np.add.at(total, doc[k:k + 2048], (found * inside[:, :, None]).sum(0))
    best = total.argmax(1)
    share = total[np.arange(len(size)), best] / np.maximum(size, 1)
    return [pa.array(np.array(net.languages, object)[best], pa.string()), pa.array(np.minimum(share, 1.0))]


def sample_texts(labelled: DataFrame, most: int) -> DataFrame:
    """An excerpt of up to ``most`` different texts of each language, as ``lang`` and ``text``."""
    rows = labelled.select("lang", "text", F.xxhash64("text").alias("hash"))
    places = F.greatest(F.char_length("text") - (EXCERPT - 1), F.lit(1))
    excerpt = F.substring("text", (1 + F.pmod("hash", places)).cast("int"), F.lit(EXCERPT))
    different = rows.select("lang", "hash").distinct()
    # Thin out large languages by hash first, so that few rows are left to rank.
    share = 2 * most / F.col("n")
    thinned = (different.join(F.broadcast(different.groupBy("lang").agg(F.count("*").alias("n"))), "lang")
               .filter((F.col("n") <= 4 * most) | (F.pmod("hash", F.lit(1 << 30)) < share * (1 << 30))))
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.pmod("hash", F.lit(1 << 30)), "hash"))
    picked = thinned.withColumn("rank", rank).filter(F.col("rank") <= most).select("lang", "hash")
    return (rows.join(F.broadcast(picked), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min(excerpt).alias("text"))
            .orderBy("lang", "hash").select("lang", "text"))


def identify(docs: DataFrame, labelled: DataFrame, text: str = "text", sample: int = SAMPLE) -> DataFrame:
    """``docs`` as the struct ``row`` with ``lang_pred`` and ``score``; learns
    from up to ``sample`` texts of each language in ``labelled`` (text, lang)."""
    letter = r"\p{L}"
    rows = sample_texts(labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(letter)), sample).collect()
    if not rows:
        return docs.select(F.struct("*").alias("row"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    net = train([r.text.encode() for r in rows], [r.lang for r in rows])
    found = annotate(docs, lambda column: predict(column, net), "lang_pred string, score double", text)
    readable = F.coalesce(F.col(f"row.{text}").rlike(letter), F.lit(False))
    return found.select("row", F.when(readable, F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                        F.when(readable, F.col("score")).otherwise(0.0).alias("score"))


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    docs = read_documents(spark, data_dir)
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    found = identify(docs.select("doc_id", "text"), docs.filter(~held_out))
    return found.select(F.col("row.doc_id").alias("doc_id"), "lang_pred", "score").withColumn("held_out", held_out)
