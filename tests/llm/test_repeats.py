"""Removal of repeated text against a plain search, on small rows made up for the tests."""

from __future__ import annotations

import random
import re

from stationseries.llm import passages, suffixes


def documents():
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choice(["on", "é", "the", "Cat,", "dog", "x1"]) + str(rng.randrange(60)) for _ in range(n))
    shared = [prose(n) for n in (12, 13, 14, 40, 90)]
    docs = [" ".join(rng.choice([prose(rng.randrange(1, 30)), rng.choice(shared)]) for _ in range(rng.randrange(1, 7))) for _ in range(60)]
    docs += [None, "", " \n", docs[3], docs[3], "a " * 40, "b " * 30 + shared[3], "a " * 20, prose(9000), "short text", "short text"]
    for _ in range(12):
        words = docs[8].split(" ")
        words[rng.randrange(len(words))] = "edited"
        docs.append("\n".join(words))
    order = list(range(len(docs)))
    rng.shuffle(order)
    return [(i, docs[k]) for i, k in enumerate(order)]


def covered(units: dict[int, list | bytes], size: int) -> dict[int, list[bool]]:
    first, out = {}, {}
    for i, own in sorted(units.items()):
        for k in range(len(own) - size + 1):
            first.setdefault(own[k:k + size], i)
    for i, own in units.items():
        gone = [False] * len(own)
        for k in range(len(own) - size + 1):
            if first[own[k:k + size]] < i:
                gone[k:k + size] = [True] * size
        out[i] = gone
    return out


def test_repeated_passages(spark):
    rows = documents()
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string")
    units = {i: tuple(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows}
    gone = covered(units, 13)
    want = {i: (len(own), sum(gone[i]), " ".join(w for w, g in zip(own, gone[i]) if not g)) for i, own in units.items()}
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in passages.remove_passages(table).collect()}
    assert got == want
    assert passages.remove_passages(table.limit(0)).count() == 0


def test_repeated_bytes(spark):
    rows = documents()
    table = spark.createDataFrame(rows, "doc_id long, text string")
    units = {i: (t or "").encode() for i, t in rows}
    gone = covered(units, 50)
    want = {i: (len(own), sum(gone[i]), sum(g and not before for g, before in zip(gone[i], [False, *gone[i]])),
                bytes(b for b, g in zip(own, gone[i]) if not g)) for i, own in units.items()}
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffixes.remove_repeats(table).collect()}
    assert got == want
    assert suffixes.remove_repeats(table.limit(0)).count() == 0


def test_merge_sorts_and_counts_shared_bytes():
    rng = random.Random(6)
    runs = [sorted(bytes(rng.choice(b"ab") for _ in range(rng.randrange(9))) for _ in range(rng.randrange(1, 30))) for _ in range(5)]
    coded = []
    for run in runs:
        shared = [0, *[suffixes.shared_bytes(a, b) for a, b in zip(run[:-1], run[1:])]]
        coded.append(iter([(n, x[n:]) for n, x in zip(shared, run)]))
    at, got = [0] * 5, []
    for run, known in suffixes.merge(coded):
        got.append(runs[run][at[run]])
        assert known == (suffixes.shared_bytes(*got[-2:]) if len(got) > 1 else 0)
        at[run] += 1
    assert got == sorted(x for run in runs for x in run)


def test_rows_without_an_id_are_kept_whole(spark):
    text = " ".join(f"word{i}" for i in range(30))
    table = spark.createDataFrame([(None, text), (4, text), (None, text), (7, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in passages.remove_passages(table).collect())
    assert got == [(0, 0), (0, 0), (4, 0), (7, 30)]
    got = sorted((r.doc_id or 0, r.n_removed) for r in suffixes.remove_repeats(table).collect())
    assert got == [(0, 0), (0, 0), (4, 0), (7, len(text))]
