"""Language models on small rows made up for the tests, and on held-out documents."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stationseries.llm import classlm, language


def documents(spark):
    rng = random.Random(2)
    kinds = {"aa": ["ba", "nu", "lo", "ka"], "bb": ["sch", "ich", "ein", "ver"], "cc": ["ñe", "ció", "los", "que"]}
    rows = []
    for i in range(300):
        lang = rng.choice(list(kinds))
        text = " ".join("".join(rng.choice(kinds[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(rng.randrange(8, 60)))
        rows.append((i, text, lang))
    rows += [(300, None, "aa"), (301, "", None), (302, "123 !!", "aa"), (303, "Ba nu " * 9000, None), (304, rows[0][1], "aa")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows


def test_scores_equal_a_recount_and_beat_single_words(spark, monkeypatch):
    docs, rows = documents(spark)
    for name, value in {"FREQUENT": 40, "EXCHANGED": 20, "CLASSES": 5}.items():
        monkeypatch.setattr(classlm, name, value)
    training = classlm.F.pmod(classlm.F.crc32(classlm.F.col("doc_id").cast("string")), classlm.F.lit(5)) != 1
    got = {r.doc_id: r for r in classlm.score(docs, training).collect()}
    split = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for i, t, _ in rows}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in split}
    count = Counter(w for i, own in split.items() if not held[i] for w in own)
    total = sum(count.values())
    for i, own in split.items():
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in own)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(own), sum(count[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base)

    # The same model, from the classes of all words.
    docs = docs.withColumn("held_out", ~training)
    train = docs.filter("NOT held_out")
    known, table = classlm.frequent_words(train, classlm.count_words(train))
    own = {int(w): int(c) for w, c in zip(known.word[:-1], known.own[:-1])}
    own |= {r.word % 2**64: r.own for r in classlm.rare_words(train, known, table).collect()}
    hashes = {w: int(classlm.tokens(pa.array([w or ""]))[1][0]) for text in split.values() for w in text}
    assert len(own) == len(count) and all(own[hashes[w]] < 5 for w in count if w) and own[hashes[None]] == 6
    classes = {i: [own.get(hashes[w], 5) for w in text] for i, text in split.items()}
    pairs = Counter(p for i, c in classes.items() if not held[i] for p in zip([6, *c], c))
    first, second = Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    kinds = Counter(own.values())
    for i, text in split.items():
        want = sum(math.log10((pairs[a, b] + 0.5) / (first[a] + 0.5 * 7) * (count[w] + 0.5) / (second[b] + 0.5 * (kinds[b] + 1)))
                   for w, a, b in zip(text, [6, *classes[i]], classes[i]))
        assert got[i].score == pytest.approx(want)
    known = [r for i, r in got.items() if held[i]]
    assert sum(r.score for r in known) > sum(r.base_score for r in known)
    assert classlm.score(docs.limit(0), training).count() == 0


def test_exchange_finds_alternating_classes():
    pairs = np.zeros((12, 12))
    for i in range(12):
        for k in range(12):
            pairs[i, k] = 10 if (i < 6) != (k < 6) else 0
    own = classlm.exchange(pairs, 12, 2)
    assert len(set(own[:6])) == len(set(own[6:])) == 1 and own[0] != own[6]


def test_languages_of_held_out_texts(spark):
    docs, rows = documents(spark)
    got = {r.doc_id: r for r in language.identify(docs, docs.filter("doc_id % 5 > 0")).select("row.doc_id", "lang_pred", "score").collect()}
    assert len(got) == len(rows)
    held = [i for i in range(0, 300, 5)]
    assert sum(got[i].lang_pred == rows[i][2] for i in held) >= 0.95 * len(held)
    assert [got[i].lang_pred for i in (300, 301, 302, 303)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language.identify(docs, docs.limit(0)).filter("lang_pred != 'und'").count() == 0


def test_rare_languages_are_learnt_beside_many_copies(spark):
    rows = [("the same text", "aa")] * 3000 + [(f"text {i}", "aa") for i in range(900)] + [(f"ñe ció {i}", "cc") for i in range(3)]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    got = [(r.lang, r.text) for r in language.sample_texts(labelled, 50).collect()]
    assert len(set(got)) == len(got) and Counter(lang for lang, _ in got) == {"aa": 50, "cc": 3}
    found = language.identify(labelled.limit(0).union(labelled.filter("lang = 'cc'")), labelled, sample=50)
    assert {r.lang_pred for r in found.collect()} == {"cc"}
