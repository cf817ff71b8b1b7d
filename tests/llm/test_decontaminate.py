"""Benchmark search against a word-by-word search, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from stationseries.llm import decontaminate as d


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        for k in range(max(1, len(other) - 12) if other else 0):
            part = other[k:k + 13]
            for i in range(len(own) - len(part) + 1):
                if own[i:i + len(part)] == part:
                    hit |= set(range(i, i + len(part)))
                    found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(own), len(hit), len(found), digest, len(hit) > 0 and 20 * len(hit) >= len(own)


def rows():
    rng = random.Random(5)
    pick = lambda n: " ".join(rng.choice(["a", "bé", "Cat", "dog,", "e-f", "9"]) for _ in range(n))
    items = [(i, pick(rng.choice([14, 20, 30]))) for i in range(9)] + [(10, "rare pair"), (11, ""), (12, None), (2, "x y z")]
    docs = [pick(30) + " " + items[i % 9][1] + "! " + pick(i * 9) for i in range(20)]
    docs += [None, "", "...", items[0][1], items[0][1], "a rare PAIR here", "rare", pick(6000), items[1][1] * 40]
    return list(enumerate(docs)), items


def test_search_equals_brute_force(spark, monkeypatch):
    docs, items = rows()
    table = spark.createDataFrame([(i, t, 1.5) for i, t in docs], "doc_id long, text string, spans double")
    other = spark.createDataFrame(items, "item_id long, text string")
    want = {i: expected(t, items) for i, t in docs}
    for size in (d.PART_BYTES, 400):
        monkeypatch.setattr(d, "PART_BYTES", size)
        found = d.search_benchmark(table, other).withColumn("n_hit", d.n_hit())
        got = {r.doc_id: (r.n_words, r.n_hit, len(r["items"]), hashlib.sha256(",".join(sorted(r["items"])).encode()).hexdigest(), r.c)
               for r in found.select("row.doc_id", "n_words", "n_hit", "items", d.contaminated().alias("c")).collect()}
        assert got == want
    kept = d.drop_contaminated(table, other)
    assert kept.schema == table.schema
    assert {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if not w[4]}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert d.drop_contaminated(empty, items).count() == 0
    assert d.drop_contaminated(some, items).count() == 1


def test_index_counts_and_locates():
    text = np.array([1, 2, 1, 2, 1, 0, 1, 2, 3, 1, 2])
    index = d.FMIndex(text, sample=4)
    low, high = index.search(np.array([[0, 1, 2], [0, 2, 1], [3, 1, 2], [2, 2, 2], [0, 0, 9]]))
    assert list(high - low) == [4, 2, 1, 0, 0]
    assert sorted(index.locate(np.arange(low[0], high[0]))) == [0, 2, 6, 9]
