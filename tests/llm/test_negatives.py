"""Hard negatives against a search of all rows."""

import numpy as np

from stationseries.llm import negatives


def brute(rows, every):
    rows = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows
            if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, its) for i, its, v in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(s, i) for s, i, its in scored if its != label and 30 * -score <= 100 * -s <= 90 * -score]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fit[:10], 1)}
    return out


def check(spark, rows, every=5):
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, id string")
    found = negatives.mine_negatives(table.repartition(3), f"id % {every} = 0").collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute(rows, every)
    return found


def made_up(n, size, seed, groups=6):
    rng = np.random.default_rng(seed)
    label = rng.integers(0, 4, n)
    vectors = rng.normal(size=(groups, size))[rng.integers(0, groups, n)] + rng.normal(size=(n, size)) * 0.4
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    return [(i, int(label[i]), vectors[i].tolist()) for i in range(n)]


def test_against_all_rows(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 40)
    monkeypatch.setattr(negatives, "SAMPLE", 200)
    monkeypatch.setattr(negatives, "SLICE", 50)
    assert check(spark, made_up(600, 8, 1))


def test_odd_rows(spark):
    rows = made_up(60, 4, 2)
    same = rows[0][2]
    rows += [(100 + i, i % 2, same) for i in range(40)]          # copies, so ties
    rows += [(200, None, same), (201, 1, None), (202, 1, [None, 1.0, 1.0, 1.0]), (203, 1, [float("nan")] * 4),
             (205, 1, [float("inf"), 0.0, 0.0, 0.0]), (None, 1, same), (210, 9, same), (215, 1, [0.0] * 4), (220, 2, [-x for x in same])]
    assert check(spark, rows)


def test_empty_table(spark):
    assert negatives.mine_negatives(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).count() == 0


def test_blocks_out_of_reach_are_left_out():
    rng = np.random.default_rng(3)
    centres = np.eye(8) * 100
    sample = np.vstack([c + rng.normal(size=(20, 8)) for c in centres])
    tree = negatives.Tree(sample)
    anchors = {"id": np.array([0]), "label": np.array([1]), "vector": centres[:1]}
    search = negatives.Search(tree, anchors, np.array([[9000.0]]), np.array([[11000.0]]), False, 10, np.float64)
    reached = 0
    for leaf in np.unique(tree.leaf(sample)):
        rows = sample[tree.leaf(sample) == leaf]
        away, squares = negatives.distances(rows, tree.points(leaf)), (rows ** 2).sum(1)
        block = {"leaf": leaf, "near": away.min(0), "far": away.max(0), "squares": [squares.min(), squares.max()]}
        held = rows @ centres[0]
        reached += search.open(block)[1].any()
        assert search.open(block)[1].any() or not ((held >= 9000) & (held <= 11000)).any()
    assert reached < len(np.unique(tree.leaf(sample))) / 2
