"""Hard negatives: rows of another label that are like an anchor, but not too like.

An anchor's positives are the rows of its label with the highest scores (inner
products). For each positive, the negatives are the best rows of other labels
whose score lies within a window, given as shares of the positive's score.

The search is exact. Split points from a bounded sample form a tree of two
levels, in which every row goes to the nearest point. Each block of a leaf keeps
the range of its rows' distances to all split points on its way. Seen from an anchor,
a window of scores is a ring of distances; by the triangle inequality, a block
whose ranges do not meet the ring can hold nothing and is left out. The rows of the other
blocks are scored one by one.

Anchors go to the tasks in slices of bounded size. Each slice first searches a
few blocks, so that the search of all blocks need only report what can still be
among the best.

Rows without an id or label, or with a vector that is null or has null or
non-finite components, take no part. Shorter vectors count as filled with zeros.
Repeated rows are separate rows, but none of them serves an anchor of the same
id, and an anchor counts once. Equal scores go by the smaller id. Scores are
exact up to 2^53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package, task_count
from .storage import save

SAMPLE = 4096      # rows that the split points are chosen from
FAN = 16           # split points of a node
BLOCK = 1024       # rows of a block, about
SLICE = 16_384     # anchors that are searched for at a time
FIRST = 32         # one block in so many is searched first
POSITIVES, NEGATIVES = 5, 10
SHARES = (30, 90)  # of a positive's score, in percent


def distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    square = (one ** 2).sum(1)[:, None] + (other ** 2).sum(1) - 2 * one @ other.T
    return np.sqrt(np.maximum(square, 0))


def spread(rows: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` rows that lie far apart: each is the furthest from those before it."""
    chosen = rows[:1]
    away = distances(rows, chosen).min(1, initial=np.inf)
    while len(rows) and len(chosen) < count and away.max() > 0:
        chosen = np.vstack([chosen, rows[away.argmax()]])
        away = np.minimum(away, distances(rows, chosen[-1:])[:, 0])
    return chosen


class Tree:
    """Split points: ``top`` and, for each of them, those of the node below it."""

    def __init__(self, sample: np.ndarray):
        self.top = spread(sample, FAN)
        home = distances(sample, self.top).argmin(1)
        self.below = [spread(sample[home == i], FAN) for i in range(len(self.top))]

    def leaf(self, rows: np.ndarray) -> np.ndarray:
        home = distances(rows, self.top).argmin(1)
        leaf = home * FAN
        for node in np.unique(home):
            leaf[home == node] += distances(rows[home == node], self.below[node]).argmin(1)
        return leaf

    def points(self, leaf: int) -> np.ndarray:
        return np.vstack([self.top, self.below[leaf // FAN]])


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as the rows of a matrix with ``size`` columns."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(column)), lengths)
    out = np.zeros((len(column), size))
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = column.flatten().to_numpy()
    return out


def read_vectors(rows: DataFrame, key: str, label: str, vector: str, scale: float | None) -> DataFrame:
    """The rows that take part, as id, label and vector; with a ``scale``, each
    component becomes the largest whole number up to its multiple."""
    values = F.col(vector).cast("array<double>")
    fine = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & values.isNotNull() & fine)
    if scale is not None:
        values = F.transform(values, lambda x: F.floor(x * F.lit(float(scale))).cast("double"))
    return rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), values.alias("vector"))


def build_blocks(rows: DataFrame, count: int, size: int) -> tuple[DataFrame, Tree | None]:
    """The rows dealt to the leaves of a tree, in blocks with their distance ranges."""
    share = min(1.0, SAMPLE / max(count, 1))
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 32)) < int(share * (1 << 32))
    sample = rows.filter(chosen | (F.lit(count) <= SAMPLE)).sort("id", "label", "vector").select("vector").toArrow()
    tree = Tree(matrix(sample.column("vector"), size))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaf(matrix(batch.column("vector"), size))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int32())], [*batch.schema.names, "leaf"])

    def pack(table: pa.Table) -> pa.Table:
        leaf, vectors = table.column("leaf")[0].as_py(), matrix(table.column("vector"), size)
        away = distances(vectors, tree.points(leaf))
        squares = (vectors ** 2).sum(1)
        values = {"leaf": leaf, "ids": table.column("id").to_numpy().tobytes(), "labels": table.column("label").to_numpy().tobytes(),
                  "vectors": vectors.tobytes(), "near": away.min(0), "far": away.max(0), "squares": [squares.min(), squares.max()]}
        return pa.table({k: [v] for k, v in values.items()}, schema=pa.schema(
            [("leaf", pa.int32()), *[(k, pa.binary()) for k in ("ids", "labels", "vectors")],
             *[(k, pa.list_(pa.float64())) for k in ("near", "far", "squares")]]))

    dealt = save(rows.mapInArrow(deal, "id long, label long, vector array<double>, leaf int"), "leaves")
    parts = np.ones(FAN * FAN, int)
    for leaf, n in dealt.groupBy("leaf").count().collect():  # one row for each leaf
        parts[leaf] = -(-n // BLOCK)
    part = F.pmod(F.xxhash64("id"), F.element_at(F.lit(parts.tolist()), F.col("leaf") + 1))
    blocks = (dealt.withColumn("part", part).repartition(task_count(rows.sparkSession), "leaf", "part").groupBy("leaf", "part")
              .applyInArrow(pack, "leaf int, ids binary, labels binary, vectors binary, near array<double>, far array<double>, "
                                  "squares array<double>"))
    return save(blocks.withColumn("first", F.pmod(F.xxhash64("ids"), F.lit(FIRST)) == 0), "blocks"), tree


class Search:
    """The best ``count`` rows for each window of each anchor, over the blocks seen so far.

    ``low`` and ``high`` are the scores that bound the windows, a row for each
    anchor. Only rows of the anchor's label count if ``same``, else only others.
    """

    def __init__(self, tree: Tree, anchors: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, same: bool, count: int,
                 exact: type):
        self.tree, self.low, self.high, self.same, self.count, self.exact = tree, low, high, same, count, exact
        self.ids, self.labels, self.vectors = (anchors[c] for c in ("id", "label", "vector"))
        self.squares = (self.vectors ** 2).sum(1)
        self.scores = np.full((low.size, count), -np.inf)
        self.found = np.full((low.size, count), np.iinfo(np.int64).max)

    def open(self, block: dict) -> tuple[np.ndarray, np.ndarray]:
        """The least score of interest for each window, and whether the block may reach it."""
        least = np.maximum(self.low, self.scores[:, -1].reshape(self.low.shape))
        away = distances(self.vectors, self.tree.points(block["leaf"]))
        near, far, (small, large) = (np.array(block[c]) for c in ("near", "far", "squares"))
        closest = np.maximum(away - far, near - away).max(1, initial=0)[:, None]
        furthest = (away + far).min(1)[:, None]
        outer = np.sqrt(np.maximum(self.squares[:, None] + large - 2 * least, 0))
        inner = np.sqrt(np.maximum(self.squares[:, None] + small - 2 * self.high, 0))
        slack = 1e-6 * (1 + furthest)
        return least, (closest <= outer + slack) & (furthest >= inner - slack) & (least <= self.high)

    def add(self, block: dict) -> None:
        ids, labels = (np.frombuffer(block[c], np.int64) for c in ("ids", "labels"))
        vectors = np.frombuffer(block["vectors"]).reshape(len(ids), -1).astype(self.exact)
        least, reached = self.open(block)
        anchors = np.flatnonzero(reached.any(1))
        for some in np.array_split(anchors, len(anchors) // 1024 + 1):
            scores = (self.vectors[some].astype(self.exact) @ vectors.T)
            mates = self.labels[some, None] == labels
            scores[(mates != self.same) | (self.ids[some, None] == ids)] = np.nan
            for window in range(self.low.shape[1]):
                at, row = np.nonzero((scores >= least[some, window, None]) & (scores <= self.high[some, window, None]))
                self.keep(some[at] * self.low.shape[1] + window, scores[at, row].astype(float), ids[row])

    def keep(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        touched = np.unique(query)
        query = np.concatenate([query, np.repeat(touched, self.count)])
        scores, ids = (np.concatenate([x, old[touched].ravel()]) for x, old in ((scores, self.scores), (ids, self.found)))
        order = np.lexsort([ids, -scores, query])
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < self.count
        self.scores[query[best], rank[best]] = scores[order][best]
        self.found[query[best], rank[best]] = ids[order][best]

    def results(self) -> pa.RecordBatch:
        query, rank = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_arrays([pa.array(query), pa.array(self.found[query, rank]),
                                           pa.array(self.scores[query, rank].astype(np.int64))], ["query", "id", "score"])


def search(blocks: DataFrame, tree: Tree, anchors: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, same: bool, count: int,
           exact: type) -> DataFrame:
    """``query`` (number of the anchor times windows, plus number of the window),
    ``rank``, ``id`` and ``score`` of the best rows."""

    def best(some: DataFrame, low: np.ndarray) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            state = Search(tree, anchors, low, high, same, count, exact)
            for batch in batches:
                for block in batch.to_pylist():
                    state.add(block)
            yield state.results()

        found = some.drop("first").mapInArrow(run, "query long, id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    known = best(blocks.filter("first"), low).filter(F.col("rank") == count).select("query", "score").toArrow()
    floor = low.copy()
    floor.flat[known.column("query").to_numpy()] = known.column("score").to_numpy()
    return best(blocks, floor)


def mine_negatives(rows: DataFrame, anchors: str = "id % 100 = 0", scale: float | None = 256, key: str = "vec_id", label: str = "label",
                   vector: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   shares: tuple[int, int] = SHARES) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score for all rows that meet the SQL condition ``anchors`` on ``id``."""
    ship_package(rows.sparkSession)
    rows = save(read_vectors(rows, key, label, vector, scale), "vectors")
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, size, largest = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(norm)).first()
    kinds = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not count:
        return rows.sparkSession.createDataFrame([], kinds)
    exact = np.float32 if largest < 1 << 24 else np.float64
    blocks, tree = build_blocks(rows, count, size)

    wanted = save(rows.filter(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
                  .select("id", "row.*"), "anchors")
    slices = -(-wanted.count() // SLICE)
    found = [rows.sparkSession.createDataFrame([], kinds)]
    for part in range(slices):
        table = wanted.filter(F.pmod(F.xxhash64("id"), F.lit(slices)) == part).toArrow()
        some = {"id": table.column("id").to_numpy(), "label": table.column("label").to_numpy(),
                "vector": matrix(table.column("vector"), size)}
        everything = np.full((len(table), 1), np.inf)
        best = search(blocks, tree, some, -everything, everything, True, positives, exact).toArrow()
        query, rank = best.column("query").to_numpy(), best.column("rank").to_numpy() - 1
        score = np.full((len(table), positives), -1, np.int64)  # no window
        score[query, rank] = best.column("score").to_numpy()
        low, high = -(-shares[0] * score // 100), shares[1] * score // 100
        mined = search(blocks, tree, some, low.astype(float), high.astype(float), False, negatives, exact)
        pairs = rows.sparkSession.createDataFrame(pa.table({
            "query": query * positives + rank, "anchor_id": some["id"][query], "positive_id": best.column("id"),
            "positive_score": best.column("score")}))
        mined = mined.join(F.broadcast(pairs), "query")  # at most SLICE times positives
        found.append(save(mined.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                                       F.col("score").alias("negative_score")), "negatives"))
    while len(found) > 1:
        found.append(found.pop(0).union(found.pop(0)))
    return found[0]
