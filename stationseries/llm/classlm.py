"""Language-model scores from a class-based bigram model.

Every training word belongs to a class, chosen so that the class of a word tells
most about the class of the next one. Exchange clustering deals the most frequent
words to classes; every other word then joins the class that best explains the
classes of its neighbours. The model's probability of a text is the product of
class transitions and of word emissions from the classes, both smoothed. All
counts are taken over all training documents.

A text's words are lower-cased and followed by one end token. A null text is
empty: it has only the end token. Words that no training text has form a class
of their own. Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .packed import Words, annotate, column_bytes, slices, tally
from .repeats import FLUSH, bucket_count, pack, unpack
from .storage import read_documents, save

CLASSES = 24
EXCHANGED = 800     # most frequent words, which the exchange deals to the classes
ROUNDS = 3          # of the exchange
FREQUENT = 50_000   # words whose classes and counts every task holds; the others are joined
PASSES = 2          # over the corpus, to find the classes of those words
PARTS = 16          # in which the tasks' counts are added up
END = np.uint64(1)


@dataclass
class Lexicon:
    """The frequent words: hashes in ascending order, counts and classes.

    The last entry of each array stands for all other words. Classes from 0 are
    those of words; ``classes`` is that of other words, the next one that of the
    end token."""

    word: np.ndarray
    n: np.ndarray
    own: np.ndarray
    classes: int

    @property
    def all(self) -> int:
        return self.classes + 2

    def places(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.word, hashes)
        return np.where(self.word[at] == hashes, at, len(self.word) - 1)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of all tokens, the end token after each text's words."""
    words = Words(column, lower=True)
    at = words.first[1:]
    return np.insert(words.doc, at, np.arange(len(column))), np.insert(words.hashes, at, END)


def before(values: np.ndarray, end: int) -> np.ndarray:
    """The value of the token before each one; an end token stands before each text."""
    return np.concatenate([[end], values[:-1]])


def count_words(train: DataFrame) -> DataFrame:
    """``word`` (hash) and count ``n`` of all words."""

    def count(column: pa.Array) -> list[pa.Array]:
        word, n = np.unique(tokens(column)[1], return_counts=True)
        empty = [None] * (len(column) - 1)
        return [pa.array([x, *empty], pa.list_(pa.int64())) for x in (word.view(np.int64), n)]

    found = annotate(train.select("text"), count, "word array<long>, n array<long>", size=2 << 20)
    return save(found.select(F.inline(F.arrays_zip("word", "n"))).groupBy("word").agg(F.sum("n").alias("n")), "words")


def spread(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def exchange(pairs: np.ndarray, clustered: int, classes: int, rounds: int = ROUNDS) -> np.ndarray:
    """Deals the first ``clustered`` words of a matrix of bigram counts to
    classes; the other rows keep classes of their own. Each word in turn moves
    to the class that makes the corpus most probable."""
    size = len(pairs)
    own = np.concatenate([np.arange(clustered) % classes, classes + np.arange(size - clustered)])
    total = classes + size - clustered
    member = np.zeros((size, total))
    member[np.arange(size), own] = 1
    table = member.T @ pairs @ member
    for _ in range(rounds):
        moved = 0
        for word in range(clustered):
            member[word] = 0
            left, right, self_ = pairs[word] @ member, pairs[:, word] @ member, pairs[word, word]
            old = own[word]
            table[old] -= left
            table[:, old] -= right
            table[old, old] -= self_
            rows = spread(table)
            # What the row and column of each class gain from taking the word in.
            part = table[:classes]
            gain = (spread(part + left) - rows[:classes]).sum(1)
            gain += (spread(table[:, :classes].T + right) - rows[:, :classes].T).sum(1)
            at = np.arange(classes)
            cross = table[at, at]
            gain += (spread(cross + left[at] + right[at] + self_) - spread(cross + left[at]) - spread(cross + right[at])
                     + spread(cross))
            for sums, own_part in ((table.sum(1) + right, left), (table.sum(0) + left, right)):
                gain -= spread(sums[:classes] + own_part.sum() + self_) - spread(sums[:classes])
            new = int(np.argmax(gain))
            table[new] += left
            table[:, new] += right
            table[new, new] += self_
            member[word, new] = 1
            own[word], moved = new, moved + (new != old)
        if not moved:
            break
    return own


def count_cells(train: DataFrame, cells_of: Callable[[pa.Array], np.ndarray], cells: int) -> np.ndarray:
    """How often ``cells_of`` names each of ``cells`` cells, over all texts. Each
    task adds up its own texts and sends the cells in use as packed arrays."""
    width = -(-cells // PARTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for batch in batches:
            for part in slices(batch, size=1 << 20):
                np.add.at(total, cells_of(part.column("text")), 1)
        used = np.flatnonzero(total)
        cuts = np.searchsorted(used, np.arange(PARTS + 1) * width)
        packed = [[pack(x[a:b]) for a, b in zip(cuts[:-1], cuts[1:])] for x in (used, total[used])]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(PARTS)), *map(pa.array, packed)], ["part", "cells", "n"])

    def add(table: pa.Table) -> pa.Table:
        at, n = (unpack(table.column(c).to_pylist()).view(np.int64) for c in ("cells", "n"))
        used, at = np.unique(at, return_inverse=True)
        total = np.zeros(len(used), np.int64)
        np.add.at(total, at, n)
        return pa.table({"part": table.column("part")[:1], "cells": [pack(used)], "n": [pack(total)]})

    ship_package(train.sparkSession)
    schema = "part long, cells binary, n binary"
    rows = train.select("text").mapInArrow(run, schema).groupBy("part").applyInArrow(add, schema).toArrow()
    total = np.zeros(cells, np.int64)
    total[unpack(rows.column("cells").to_pylist()).view(np.int64)] = unpack(rows.column("n").to_pylist()).view(np.int64)
    return total


def worth(table: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """What a neighbour of each class before a word, and after it, says for each
    class of the word. Whole numbers, so that sums don't depend on their order."""
    size = np.log(table.sum(0) + 0.5)[:classes]
    logs = np.log(table + 0.5)
    return tuple(np.rint(1e4 * (x - size)).astype(np.int64) for x in (logs[:, :classes], logs[:classes].T))


def frequent_words(train: DataFrame, counts: DataFrame) -> tuple[Lexicon, np.ndarray]:
    """The frequent words with their classes, and the bigram counts of the classes."""
    top = counts.orderBy(F.col("word") != int(END), F.desc("n"), "word").limit(FREQUENT).toArrow()
    word, n = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    exchanged = word[1:EXCHANGED + 1]  # the end token is first
    order = np.argsort(word)
    known = Lexicon(np.append(word[order], ~np.uint64(0)), np.append(n[order], 0), np.full(len(word) + 1, CLASSES), CLASSES)
    fixed, end = known.places(exchanged), int(known.places(np.array([END]))[0])
    size = len(exchanged) + 2
    number = np.full(len(known.word), size - 2)
    number[fixed] = np.arange(len(fixed))
    number[end] = size - 1

    def bigrams(column: pa.Array) -> np.ndarray:
        numbers = number[known.places(tokens(column)[1])]
        return before(numbers, size - 1) * size + numbers

    pairs = count_cells(train, bigrams, size * size).reshape(size, size).astype(float)
    known.own[fixed] = exchange(pairs, len(fixed), CLASSES)[:len(fixed)]
    known.own[end] = CLASSES + 1
    moving = np.ones(len(known.word), bool)
    moving[[*fixed, end, len(word)]] = False
    for _ in range(PASSES):
        found, every = replace(known, own=known.own.copy()), known.all

        def sides(column: pa.Array) -> np.ndarray:
            at = found.places(tokens(column)[1])
            own = found.own[at]
            return np.concatenate([2 * at * every + before(own, every - 1), (2 * before(at, end) + 1) * every + own])

        near = count_cells(train, sides, len(found.word) * 2 * every).reshape(-1, 2, every)
        table = np.zeros((every, every), np.int64)
        np.add.at(table, found.own, near[:, 1])
        left, right = worth(table, CLASSES)
        known.own[moving] = np.argmax(near[moving, 0] @ left + near[moving, 1] @ right, axis=1)
    return known, table


def rare_words(train: DataFrame, known: Lexicon, table: np.ndarray) -> DataFrame:
    """``word``, class ``own`` and count ``n`` of all words that ``known`` lacks."""
    buckets = bucket_count(train)
    left, right = worth(table, known.classes)

    def packed(hashes: np.ndarray, cells: np.ndarray) -> pa.RecordBatch:
        bucket = (hashes % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        used, first = np.unique(bucket[order], return_index=True)
        cuts = [*first, len(order)]
        columns = [[pack(x[order[a:b]], width) for a, b in zip(cuts[:-1], cuts[1:])] for x, width in ((hashes, 8), (cells, 2))]
        return pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(x, pa.binary()) for x in columns]], ["bucket", "hashes", "cells"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for part in slices(batch):
                hashes = tokens(part.column("text"))[1]
                at = known.places(hashes)
                own = known.own[at]
                rare = np.flatnonzero(at == len(known.word) - 1)
                after = own[np.minimum(rare + 1, len(own) - 1)]
                held.append((hashes[rare], before(own, known.all - 1)[rare] * known.all + after))
                count += len(rare)
                if count >= FLUSH:
                    yield packed(*map(np.concatenate, zip(*held)))
                    held, count = [], 0
        if count:
            yield packed(*map(np.concatenate, zip(*held)))

    def choose(group: pa.Table) -> pa.Table:
        hashes, cells = (unpack(group.column(c).to_pylist(), width) for c, width in (("hashes", 8), ("cells", 2)))
        order = np.argsort(hashes, kind="stable")
        word, first, n = np.unique(hashes[order], return_index=True, return_counts=True)
        cells = cells[order].astype(np.int64)
        votes = np.add.reduceat(left[cells // known.all] + right[cells % known.all], first, axis=0)
        return pa.table({"word": word.view(np.int64), "own": np.argmax(votes, axis=1).astype(np.int32), "n": n})

    ship_package(train.sparkSession)
    sent = train.select("text").mapInArrow(send, "bucket int, hashes binary, cells binary")
    return save(sent.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(choose, "word long, own int, n long"), "rare")


def encode(docs: DataFrame, known: Lexicon, rare: DataFrame) -> DataFrame:
    """``docs`` with the class of each token as one byte of ``codes``, the number
    of tokens and of known ones, and ``logs``, the sum of log10(count + 0.5)."""

    def look_up(column: pa.Array) -> list[pa.Array]:
        doc, hashes = tokens(column)
        at, rows = known.places(hashes), len(column)
        other = np.flatnonzero(at == len(known.word) - 1)
        ends, cuts = (np.searchsorted(x, np.arange(rows + 1)).astype(np.int32) for x in (doc, doc[other]))
        logs = np.log10(known.n[at] + 0.5)
        codes = pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(ends), pa.py_buffer(known.own[at].astype(np.uint8))])
        return [pa.array(np.diff(ends).astype(np.int64)), pa.array(np.bincount(doc, logs, rows)), codes,
                pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes[other].view(np.int64)))]

    found = annotate(docs, look_up, "n_tokens long, logs double, codes binary, rare array<long>")
    found = save(found.select("row.doc_id", "row.held_out", "n_tokens", "logs", "codes", "rare")
                 .withColumn("row_no", F.monotonically_increasing_id()), "tokens")
    gain = F.log10(F.col("n") + 0.5) - F.log10(F.lit(0.5))
    more = (found.select("row_no", F.posexplode("rare").alias("place", "word")).join(rare, "word")
            .groupBy("row_no").agg(F.collect_list(F.struct("place", "own")).alias("found"), F.sum(gain).alias("gain")))
    joined = found.join(more, "row_no", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_tokens") - F.size("rare") + F.coalesce(F.size("found"), F.lit(0))).alias("n_known"),
        (F.col("logs") + F.coalesce("gain", F.lit(0.0))).alias("logs"), "codes", F.coalesce("found", F.array()).alias("found"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = column_bytes(batch.column("codes"))
            data, found = data.copy(), batch.column("found")
            other = np.flatnonzero(data == known.classes)
            first = np.repeat(np.searchsorted(other, at[:-1]), pc.list_value_length(found).to_numpy())
            place, own = (pc.struct_field(found.flatten(), c).to_numpy() for c in ("place", "own"))
            data[other[first + place]] = own
            codes = pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], codes], [*batch.schema.names[:5], "codes"])

    return save(joined.mapInArrow(fill, joined.drop("found").schema), "classes")


def score(docs: DataFrame, training: F.Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score (of single
    words) and score (of the class model), both log10 probabilities."""
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), (~training).alias("held_out"))
    train = docs.filter(~F.col("held_out"))
    counts = count_words(train)
    total = counts.agg(F.count("*").alias("kinds"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    known, table = frequent_words(train, counts)
    rare = rare_words(train, known, table)
    coded, every = encode(docs, known, rare), known.all

    def bigrams(column: pa.Array) -> np.ndarray:
        codes = column_bytes(column)[0].astype(np.int64)
        return np.bincount(before(codes, every - 1) * every + codes, minlength=every * every)

    table = tally(coded.filter(~F.col("held_out")), bigrams, every * every, "codes").reshape(every, every)
    follow = np.log10((table + 0.5) / (table.sum(1, keepdims=True) + 0.5 * every))
    kinds = np.bincount(known.own[:-1], minlength=every)
    for row in rare.groupBy("own").count().collect():
        kinds[row.own] += row["count"]
    emit = np.log10(table.sum(0) + 0.5 * (kinds + 1))

    def model(column: pa.Array) -> list[pa.Array]:
        codes, at = column_bytes(column)
        logs = follow[before(codes, every - 1), codes] - emit[codes]
        return [pa.array(np.bincount(np.repeat(np.arange(len(column)), np.diff(at)), logs, len(column)))]

    base = float(np.log10(total.n + 0.5 * (total.kinds + 1)))
    return (annotate(coded, model, "model double", text="codes").select("row.*", "model").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total.n).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * base).alias("base_score"), (F.col("logs") + F.col("model")).alias("score"))
        .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model learnt from four fifths of them."""
    training = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) != 1
    return score(read_documents(spark, data_dir), F.coalesce(training, F.lit(True)))
