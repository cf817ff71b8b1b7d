"""Near-duplicate groups against all-pairs similarity, on small rows made up for the tests."""

from __future__ import annotations

import random
import re

from stationseries.llm import near
from stationseries.llm.components import components


def shingles(text):
    w = re.findall("[a-z0-9é]+", text.lower())
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}


def test_groups_hold_copies_and_leave_others_alone(spark):
    rng = random.Random(1)
    prose = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    passage, docs, truth = prose(60), [], []
    for group in range(12):
        base = prose(300)
        docs.append(base)
        for _ in range([0, 1, 2, 40][group % 4]):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(300)] = "changed"
            docs.append(copy)
        truth += [group] * (len(docs) - len(truth))
    docs += [prose(200) + passage for _ in range(60)]
    truth += range(100, 160)
    texts = [" ".join(d) for d in docs] + [None, None, "", "one two", "One  two!", "one three", " ".join(prose(20000))]
    truth += [200, 201, 202, 203, 203, 204, 205]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("id", near.F.lit("x"))
    got = {r.doc_id: r.group_id for r in near.near_duplicates(table).collect()}
    assert got == {i: truth.index(group) for i, group in enumerate(truth)}
    kept = near.drop_near_duplicates(table.union(table.limit(3)))
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({truth.index(g) for g in truth})
    assert near.drop_near_duplicates(table.limit(0)).count() == 0


def test_every_similar_pair_shares_a_group(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(3):
        base = [f"w{rng.randrange(3000)}" for _ in range(240)]
        for _ in range(70):
            copy = list(base)
            for _ in range(rng.randrange(14)):
                copy[rng.randrange(240)] = f"new{rng.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    group = {r.doc_id: r.group_id for r in near.near_duplicates(table).collect()}
    sets = [shingles(t) for t in texts]
    close = {}
    for a in range(len(texts)):
        for b in range(a):
            share = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if share >= 0.8:
                assert group[a] == group[b]
            if share >= 0.7:
                close.setdefault(a, set()).add(group[b])
                close.setdefault(b, set()).add(group[a])
    members = [i for i in group if list(group.values()).count(group[i]) > 1]
    assert len(set(group.values())) > 6 and members
    assert all(group[i] in close[i] for i in members)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, k) for k in range(6, 40)] + [(1, 2), (2, 1), (3, 3)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 100 for i in range(100, 161)}, **{k: 5 for k in range(5, 40)}, 1: 1, 2: 1}
