"""Source mixing and sharding on small rows made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

from stationseries.llm import mixing, shards


def test_targets_share_out_what_is_cut_off():
    assert mixing.targets([100, 100, 100]) == pytest.approx([200, 75 + 25 / 3, 150 + 50 / 3])
    assert mixing.targets([]) == []
    assert mixing.targets([0, 0]) == [0, 0]
    assert sum(mixing.targets([5, 1000, 7, 90])) == pytest.approx(1.5 * 1102)


def documents(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 37 % 200)), f"s{i % 4}" if i % 9 else None, 0) for i in range(600)]
    rows += [(1000, None, "s0", 0), (1001, " \n", "s9", 0), (1002, "x " * 9000, "s1", 0), (5, rows[5][1], rows[5][2], 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int"), rows


def test_mix_comes_near_its_targets(spark):
    docs, rows = documents(spark)
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    assert all(0 <= r.taken <= 2 * r["size"] for r in got)
    taken, size = Counter(), Counter()
    for r in got:
        taken[r.source] += r.taken
        size[r.source] += r["size"]
    for r in got:
        assert size[r.source] == r.source_size
        assert taken[r.source] == pytest.approx(r.target, rel=0.02, abs=20)
    again = {(r.doc_id, r.taken) for r in mixing.mix(docs.repartition(7)).collect()}
    assert again == {(r.doc_id, r.taken) for r in got}
    assert mixing.mix_documents(docs).schema == docs.schema
    assert mixing.mix(docs.limit(0)).count() == 0


def test_small_sources_meet_their_targets_in_a_large_corpus(spark):
    small = [(i, " ".join(["w"] * n), f"small{n}") for n in (1, 3, 20, 70, 400) for i in range(n * 10, n * 10 + 3)]
    large = spark.range(10_000, 10_040).selectExpr("id doc_id", "repeat('w ', 200000) text", "'large' source")
    docs = large.union(spark.createDataFrame(small, "doc_id long, text string, source string"))
    taken, target = Counter(), {}
    for r in mixing.mix(docs).collect():
        taken[r.source] += r.taken
        target[r.source] = r.target
    for source, goal in target.items():
        assert taken[source] == pytest.approx(goal, rel=0.01, abs=1)
    kept = {r.source for r in mixing.mix_documents(docs).select("source").distinct().collect()}
    assert kept == set(target)


def test_shards_are_even_stable_and_replace_clashing_columns(spark):
    names = tuple(f"n{i}" for i in range(10))
    table, fewer = shards.lookup_table(names, 9973), shards.lookup_table(names[:-1], 9973)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 0.1 * 9973
    docs = spark.createDataFrame([(1, "x"), (None, "y"), (1, "z")], "doc_id long, shard string")
    got = shards.assign_shards(docs, names).collect()
    assert len(got) == 3 and len({r.shard for r in got if r.doc_id == 1}) == 1
    assert shards.assign_shards(docs.limit(0)).count() == 0


def test_whole_documents_get_a_shard(spark, sf001):
    docs = shards.read_documents(spark, sf001)
    got = shards.shard_documents(spark, sf001)
    assert got.columns == [*docs.columns, "slot", "shard"]
    assert got.select(docs.columns).exceptAll(docs).count() == 0 and got.count() == docs.count()
