"""Benchmark decontamination with an FM-index per training shard.

Each shard of documents (a few megabytes) gets a full-text index over words:
the Burrows-Wheeler transform in a wavelet tree, and a sample of the suffix
positions. All test phrases are searched backwards at once, a word a step;
the sampled positions locate the hits, which merge into spans.

A phrase is a run of 13 words of a benchmark item, or a shorter item as a
whole. Only runs of words that some phrase uses enter the index, since no
phrase can match elsewhere. The benchmark goes to the tasks in parts of
bounded size; each part is searched in all documents.

Null and blank texts have no words and are clean; items without words match
nothing; repeated rows are judged alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .packed import PUNCTUATION, Words, annotate
from .storage import read_documents, save

WINDOW = 13
PART_BYTES = 16 << 20
SAMPLE = 8
FOUND = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases as rows of word numbers (from 1), filled up with 0 on
    the left; ``items[first[i]:first[i + 1]]`` are the items of phrase ``i``."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    items: np.ndarray


def phrases(texts: pa.Array, item_ids: list[str], window: int = WINDOW) -> Phrases:
    words = Words(texts, PUNCTUATION, lower=True)
    vocabulary = np.unique(words.hashes)
    numbers = np.searchsorted(vocabulary, words.hashes) + 1
    rows, items = [], []
    for item, (first, count) in enumerate(zip(words.first, words.counts)):
        own = numbers[first:first + count]
        for k in range(max(1, count - window + 1) if count else 0):
            row = np.zeros(window, np.int64)
            part = own[k:k + window]
            row[window - len(part):] = part
            rows.append(row)
            items.append(item)
    if not rows:
        return Phrases(vocabulary, np.zeros((0, window), np.int64), *[np.zeros(n, np.int64) for n in (0, 1)],
                       np.zeros(0, object))
    distinct, which = np.unique(np.array(rows), axis=0, return_inverse=True)
    which = which.ravel()
    order = np.argsort(which, kind="stable")
    return Phrases(vocabulary, distinct, (distinct > 0).sum(1), np.searchsorted(which[order], np.arange(len(distinct) + 1)),
                   np.array(item_ids, object)[np.array(items)[order]])


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffixes of ``text`` in order, by doubling the compared length."""
    _, rank = np.unique(text, return_inverse=True)
    step, n = 1, len(text)
    while True:
        following = np.zeros(n, np.int64)
        following[:-step] = rank[step:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        step *= 2
        if rank[order[-1]] == n - 1 or step >= n:
            return order


class FMIndex:
    """Backward search over a sequence of positive numbers, where 0 parts the runs."""

    def __init__(self, text: np.ndarray, sample: int = SAMPLE):
        text = np.append(text + 1, 0)
        order = suffix_order(text)
        self.last = text[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sampled, self.position = order % sample == 0, order
        self.levels = []
        left = self.last
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (left >> bit) & 1
            zeros = np.concatenate([[0], np.cumsum(1 - ones)])
            self.levels.append((bit, zeros))
            left = np.concatenate([left[ones == 0], left[ones == 1]])

    def rank(self, word: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``word`` stands in the transform before ``end``."""
        start = np.zeros_like(end)
        for bit, zeros in self.levels:
            one = (word >> bit) & 1 == 1
            start, end = (np.where(one, zeros[-1] + x - zeros[x], zeros[x]) for x in (start, end))
        return end - start

    def search(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each row's words (0: none)."""
        low, high = np.zeros(len(rows), np.int64), np.full(len(rows), len(self.last))
        for column in rows.T[::-1]:
            word = np.minimum(column + 1, len(self.smaller) - 2)
            known = (column + 1 == word) | (column == 0)
            nexts = [self.smaller[word] + self.rank(word, x) for x in (low, high)]
            low = np.where(column > 0, nexts[0], low)
            high = np.where(column > 0, np.where(known, nexts[1], low), high)
        return low, np.maximum(low, high)

    def locate(self, at: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: steps back to the nearest sampled one."""
        at, steps = at.copy(), np.zeros(len(at), np.int64)
        while len(open_ := np.flatnonzero(~self.sampled[at])):
            word = self.last[at[open_]]
            at[open_] = self.smaller[word] + self.rank(word, at[open_])
            steps[open_] += 1
        return self.position[at] + steps


def find(texts: pa.Array, wanted: Phrases) -> list[pa.Array]:
    """Per text: the number of words, the spans of words inside any phrase,
    and the items whose phrases occur."""
    words = Words(texts, PUNCTUATION, lower=True)
    n, rows = len(words.start), len(words.counts)
    hit, owner, items = np.zeros(n + 1, np.int64), np.zeros(0, np.int64), np.zeros(0, object)
    if n and len(wanted.words):
        at = np.minimum(np.searchsorted(wanted.vocabulary, words.hashes), len(wanted.vocabulary) - 1)
        known = wanted.vocabulary[at] == words.hashes
        # Runs of known words of one document, long enough for a phrase.
        run = np.cumsum(np.concatenate([[True], (words.doc[1:] != words.doc[:-1]) | (known[1:] != known[:-1])])) - 1
        use = np.flatnonzero(known & (np.bincount(run)[run] >= wanted.lengths.min()))
        if len(use):
            gap = np.concatenate([[0], np.cumsum(run[use[1:]] != run[use[:-1]])])
            text = np.zeros(len(use) + gap[-1], np.int64)
            where = np.full(len(text), -1)
            text[np.arange(len(use)) + gap], where[np.arange(len(use)) + gap] = at[use] + 1, use
            index = FMIndex(text)
            low, high = index.search(wanted.words)
            count = high - low
            phrase = np.repeat(np.arange(len(count)), count)
            offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            start = where[index.locate(low[phrase] + offset)]
            np.add.at(hit, start, 1)
            np.add.at(hit, start + wanted.lengths[phrase], -1)
            pairs = np.unique(np.stack([words.doc[start], phrase]), axis=1) if len(start) else np.zeros((2, 0), int)
            each = wanted.first[pairs[1] + 1] - wanted.first[pairs[1]]
            owner = np.repeat(pairs[0], each)
            items = wanted.items[np.arange(each.sum()) - np.repeat(np.cumsum(each) - each - wanted.first[pairs[1]], each)]
    inside = np.cumsum(hit)[:-1] > 0
    new = np.concatenate([[True], words.doc[1:] != words.doc[:-1]])[:n]
    before = np.concatenate([[False], inside[:-1]])[:n]
    after = np.concatenate([inside[1:] & ~new[1:], [False]])[:n]
    starts, ends = np.flatnonzero(inside & (~before | new)), np.flatnonzero(inside & ~after) + 1
    own = words.doc[starts] if n else starts
    spans = pa.StructArray.from_arrays([pa.array(starts - words.first[own]), pa.array(ends - words.first[own])],
                                       ["start", "end"])
    names = [sorted({*items[a:b]}) for a, b in zip(np.searchsorted(owner, np.arange(rows)),
                                                   np.searchsorted(owner, np.arange(rows), "right"))]
    offsets = pa.array(np.searchsorted(own, np.arange(rows + 1)).astype(np.int32))
    return [pa.array(words.counts), pa.ListArray.from_arrays(offsets, spans), pa.array(names, pa.list_(pa.string()))]


def search_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as the struct ``row`` with ``n_words``, ``spans`` (merged word
    ranges that occur in the benchmark) and ``items`` (ids as text)."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    found = None
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow().combine_chunks()
        texts = pa.concat_arrays([c.cast(pa.string()) for c in rows.column("text").chunks] or [pa.array([], pa.string())])
        wanted = phrases(texts, [str(x) for x in rows.column("item_id").to_pylist()])
        if found is None:
            found = annotate(docs, lambda column, wanted=wanted: find(column, wanted), FOUND, text, size=4 << 20)
        else:
            before = save(found, "searched")
            more = annotate(before.select("*", F.col(f"row.{text}").alias("part_text")),
                            lambda column, wanted=wanted: find(column, wanted), FOUND, "part_text", size=4 << 20)
            joined = F.array_union("row.items", "items")
            found = more.select("row.row", "n_words", merged("row.spans", "spans").alias("spans"), joined.alias("items"))
    return found


def merged(one: str, other: str) -> F.Column:
    """The union of two lists of word ranges, as sorted ranges that do not touch."""
    return F.expr(f"""
        aggregate(array_sort(concat({one}, {other})), cast(array() AS array<struct<start:bigint,end:bigint>>), (a, x) ->
            CASE WHEN size(a) > 0 AND x.start <= a[size(a) - 1].end
                 THEN concat(slice(a, 1, size(a) - 1), array(named_struct('start', a[size(a) - 1].start,
                                                                          'end', greatest(x.end, a[size(a) - 1].end))))
                 ELSE concat(a, array(x)) END)""")


def n_hit() -> F.Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda a, x: a + x.end - x.start)


def contaminated() -> F.Column:
    """At least a twentieth of the words stand in the benchmark."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns unchanged."""
    found = search_benchmark(docs, benchmark).withColumn("n_hit", n_hit())
    return found.filter(~contaminated()).select("row.*")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, with their word spans."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = search_benchmark(docs, read_documents(spark, data_dir, "benchmark")).withColumn("n_hit", n_hit())
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"), "spans")
