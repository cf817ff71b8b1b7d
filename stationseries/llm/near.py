"""Near-duplicate documents by weighted MinHash over TF-IDF shingles.

A shingle is a run of five words (a shorter text is one shingle); its weight
is how often the text holds it times its rarity in the corpus, scaled to 1 to
2. Improved consistent weighted sampling draws shingles so that two texts
draw the same one with a probability equal to their weighted Jaccard
similarity. The draws are dealt to bands, and texts that agree in all draws of
two bands are compared by their whole shingle sets; links of similarity 0.8 or
more form the groups. Two texts of similarity 0.8 agree in two of the 14 bands
with a probability of 0.999, texts that share a mere passage hardly ever.

The members of a pair of bands are not simply compared all with all. They are first
compared with the most typical of them, the one with the fewest shingles that no other
text has; what did not match, with up to four others, and the rest with up to sixteen.
The links so far give groups, and only members of different groups in one pair of
bands are then compared with each other, which finds every missing link between
groups. Before two texts meet, small descriptions tell whether they can be similar at all:
how many shingles no other text has, and a sketch that bounds how many differ. A text that is found nowhere similar stays alone.

Equal texts are one group from the start. A null text is a group of its own;
blank texts that are equal form a group. Repeated rows with one id get one
result row each.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .packed import PUNCTUATION, Words, annotate, mix, powers, tally
from .storage import read_documents, save

SHINGLE = 5
SIMILARITY = 0.8
BANDS, DRAWS = 14, 3
TURNS = 3
SKETCH = 8       # 64-bit words of a text's sketch
CELLS = 1 << 16  # of the table of shingle frequencies
POOL = 1 << 16   # of random draws


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: row, 48-bit hash and count, in order."""
    words = Words(column, PUNCTUATION, lower=True)
    value, at = words.windows(SHINGLE)
    doc = words.doc[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    if len(short):
        use = np.flatnonzero(np.isin(words.doc, short))
        order = use - words.first[words.doc[use]]
        total = np.zeros(len(words.counts), np.uint64)
        np.add.at(total, words.doc[use], words.hashes[use] * powers(SHINGLE)[order])
        value, doc = np.concatenate([value, mix(total[short])]), np.concatenate([doc, short])
    key, count = np.unique((doc.astype(np.uint64) << np.uint64(48)) | (value >> np.uint64(16)), return_counts=True)
    return (key >> np.uint64(48)).astype(np.int64), key & np.uint64((1 << 48) - 1), count


def rarity(docs: DataFrame, text: str = "text") -> np.ndarray:
    """A weight from 1 (in every text) to 2 (in none) for each hash cell of
    shingles. The table has a fixed size; shingles that share a cell share a weight."""

    def count(column: pa.Array) -> np.ndarray:
        doc, shingle, _ = shingles(column)
        cell = np.unique(doc * CELLS + (shingle & np.uint64(CELLS - 1)).astype(np.int64)) % CELLS
        return np.bincount(cell, minlength=CELLS)

    n = docs.count() + 1
    return (2 - np.log(tally(docs, count, CELLS, text) + 1) / np.log(n + 1)).astype(np.float32)


@functools.lru_cache(maxsize=64)
def pool(draw: int) -> tuple[np.uint64, np.ndarray, np.ndarray, np.ndarray]:
    """The random numbers of one draw: a hash factor, and for each of its
    values the step, level and shift of the consistent sampling."""
    rng = np.random.default_rng(draw)
    return (np.uint64(rng.integers(1 << 62) * 2 + 1), rng.gamma(2, 1, POOL).astype(np.float32),
            np.log(rng.gamma(2, 1, POOL)).astype(np.float32), rng.random(POOL, np.float32))


def draws(column: pa.Array, weights: np.ndarray, bands: int = BANDS, size: int = DRAWS) -> list[pa.Array]:
    """One hash a band of the shingles drawn from each text; none for texts without words."""
    doc, shingle, count = shingles(column)
    first = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]])) if len(doc) else doc
    which = np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]])) if len(doc) else doc
    weight = np.log(count * weights[(shingle & np.uint64(CELLS - 1)).astype(np.int64)]).astype(np.float32)
    out = np.zeros((len(first), bands), np.uint64)
    for k in range(bands * size):
        if not len(doc):
            break
        factor, step, level, shift = pool(k)
        at = ((shingle * factor) >> np.uint64(48)).astype(np.int64)
        step, shift = step[at], shift[at]
        height = np.floor(weight / step + shift)
        value = level[at] - step * (height - shift + 1)
        drawn = np.flatnonzero(value == np.minimum.reduceat(value, first)[which])
        drawn = drawn[np.searchsorted(which[drawn], np.arange(len(first)))]
        code = mix(shingle[drawn] + (height[drawn].astype(np.int64) << 48).astype(np.uint64))
        out[:, k // size] = mix(out[:, k // size] + code + np.uint64(k))
    offsets = np.searchsorted(doc[first], np.arange(len(column) + 1)) * bands
    return [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(out.ravel().view(np.int64)))]


def similarity(one: np.ndarray, other: np.ndarray, weights: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sets of shingles, or the plain one
    where it is higher: a large group of copies makes its own shingles common,
    which must not drive it apart."""
    every = np.concatenate([one, other])
    every.sort()
    both = every[1:][every[1:] == every[:-1]]
    weight = weights[both & (CELLS - 1)].sum()
    return float(max(len(both) / max(1, len(every) - len(both)),
                     weight / max(1e-9, weights[every & (CELLS - 1)].sum() - weight)))


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of the sketch's bits, whether an odd number of shingles falls on
    it. Two texts differ in at most as many bits as in shingles."""
    bit = (shingles * np.uint32(0x9E3779B1)) >> np.uint32(32 - 9)
    return np.packbits(np.bincount(bit, minlength=64 * SKETCH).astype(np.uint8) & 1).view(np.int64)


def describe(sets: DataFrame, weights: np.ndarray) -> DataFrame:
    """Per text (id): ``sketch``, and in ``sizes`` the number and the weight of
    all its shingles and of its own, which no other text has."""

    def spell(batches):
        for batch in batches:
            parts = [np.frombuffer(x, np.uint32) for x in batch.column("shingles").to_pylist()]
            ids = np.repeat(batch.column("id").to_numpy(), [len(x) for x in parts])
            shingle = np.concatenate(parts) if parts else np.zeros(0, np.uint32)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(shingle.view(np.int32)), pa.array(weights[shingle & (CELLS - 1)])],
                                             ["id", "shingle", "weight"])

    def sum_up(batches):
        for batch in batches:
            parts = [np.frombuffer(x, np.uint32) for x in batch.column("shingles").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(x) for x in parts], pa.float64()),
                 pa.array([float(weights[x & (CELLS - 1)].sum()) for x in parts], pa.float64()),
                 pa.array([parities(x) for x in parts], pa.list_(pa.int64()))], ["id", "all", "all_weight", "sketch"])

    own = (sets.mapInArrow(spell, "id long, shingle int, weight float").groupBy("shingle")
           .agg(F.min("id").alias("id"), F.max("id").alias("last"), F.min("weight").alias("weight"))
           .filter("id = last").groupBy("id").agg(F.count("*").alias("n"), F.sum("weight").alias("weight")))
    whole = sets.mapInArrow(sum_up, "id long, all double, all_weight double, sketch array<long>")
    return whole.join(own, "id", "left").select("id", "sketch", F.array(*[F.coalesce(c, F.lit(0)).cast("float") for c in (
        "all", "all_weight", "n", "weight")]).alias("sizes"))


def may_match(least: float) -> Column:
    """Whether two texts, described by (sizes, sketch) and (its_sizes,
    its_sketch), can be similar enough. They differ at least in their own shingles
    and in as many as their sketches do; no shingle weighs less than 1."""
    (n, weight, own, own_weight), (its_n, its_weight, its_own, its_own_weight) = (
        [F.col(c)[k] for k in range(4)] for c in ("sizes", "its_sizes"))
    bits = sum((F.bit_count(F.col("sketch")[k].bitwiseXOR(F.col("its_sketch")[k])) for k in range(SKETCH)), F.lit(0))
    share = (1 - least) / (1 + least) + 1e-4  # of both texts' shingles that may differ

    def differ(all_, its_all, own, its_own):
        return all_ + its_all - 2 * F.least(all_ - own, its_all - its_own)

    plain = F.greatest(bits, differ(n, its_n, own, its_own)) <= share * (n + its_n)
    weighted = F.greatest(own_weight + its_own_weight + F.greatest(bits - own - its_own, F.lit(0)),
                          differ(weight, its_weight, own_weight, its_own_weight)) <= share * (weight + its_weight)
    return plain | weighted


def compare(pairs: DataFrame, sets: DataFrame, weights: np.ndarray) -> DataFrame:
    """``pairs`` (a, b) with the similarity of their texts."""

    def run(batches):
        for batch in batches:
            one, other = (batch.column(c) for c in ("one", "other"))
            value = [similarity(*(np.frombuffer(x.as_py(), np.uint32) for x in both), weights)
                     for both in zip(one, other, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(value, pa.float64())],
                                             ["a", "b", "similarity"])

    def side(name: str, column: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.col("shingles").alias(column))

    return pairs.join(side("a", "one"), "a").join(side("b", "other"), "b").mapInArrow(run, "a long, b long, similarity double")


def linked(members: DataFrame, sets: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """Groups (node, root) of the members (band, id, bands) that similar texts hold together."""
    sizes = save(describe(sets, weights), "sizes")
    members = save(members.join(sizes, "id"), "members")

    def check(pairs: DataFrame) -> DataFrame:
        found = compare(pairs.distinct(), sets, weights).filter(F.col("similarity") >= least)
        return save(found.select("a", "b"), "pairs")

    def pairs(df: DataFrame, one: str, other: str) -> DataFrame:
        return df.select("band", "id", F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))

    links, left = [], members.select("band", "id", "sizes", "sketch")
    for turn in range(TURNS):
        hashed = F.xxhash64("id", F.lit(turn))
        typical = F.struct((F.col("sizes")[2] / F.col("sizes")[0]).alias("own"), hashed.alias("order"))
        leads = (left.groupBy("band", F.pmod(hashed, F.lit(4 ** turn)).alias("part"))
                 .agg(F.min_by(F.struct(F.col("id").alias("lead"), F.col("sizes").alias("its_sizes"), F.col("sketch").alias("its_sketch")), typical).alias("lead"))
                 .select("band", "lead.*"))
        stars = pairs(left.join(leads, "band").filter("id != lead").filter(may_match(least)), "id", "lead")
        links.append(check(stars.select("a", "b")))
        done = save(stars.join(links[-1], ["a", "b"], "left_semi").select("band", "id").distinct(), "matched")
        left = save(left.join(done, ["band", "id"], "left_anti"), "members")
    links = functools.reduce(DataFrame.union, links)
    roots = components(links)
    grouped = members.join(roots, F.col("id") == F.col("node"), "left").select(
        "band", "id", "bands", "sizes", "sketch", F.coalesce("root", "id").alias("root"))
    counts = grouped.groupBy("band", "root").agg(F.count("*").alias("n"))
    largest = counts.groupBy("band").agg(F.count("*").alias("groups"), F.max_by("root", F.struct("n", "root")).alias("main"))
    mixed = save(grouped.join(largest.filter("groups > 1"), "band").select("band", "id", "bands", "sizes", "sketch", "root", "main"), "mixed")
    others = mixed.filter("root != main").select("band", F.col("id").alias("other"), F.col("bands").alias("its_bands"),
                                                 F.col("sizes").alias("its_sizes"), F.col("sketch").alias("its_sketch"), F.col("root").alias("its_root"))
    # Two texts meet only in the first pair of bands in which they agree.
    first = F.slice(F.array_intersect("bands", "its_bands"), 1, 2)
    across = mixed.join(others, "band").filter("root != its_root AND (root = main OR id < other)").filter(
        may_match(least)).filter(F.xxhash64(first[0], first[1]) == F.col("band"))
    return components(links.union(check(pairs(across, "id", "other").select("a", "b"))))


def shared(members: DataFrame) -> DataFrame:
    """The members whose band holds another one."""
    return members.join(members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band"), "band")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``group_id``, the smallest id among the documents that
    are linked to it by similar texts."""
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    weights = rarity(docs)
    copy = F.when(F.col("row.text").isNotNull(), F.md5("row.text"))
    drawn = save(annotate(docs, lambda column: draws(column, weights), "bands array<long>", "text")
                 .select("row.id", copy.alias("copy"), "bands"), "draws")
    # One document stands for all with the same text.
    texts = save(drawn.filter("copy IS NOT NULL").groupBy("copy")
                 .agg(F.min("id").alias("id"), F.first("bands").alias("bands")), "texts")
    members = texts.select("id", F.posexplode("bands").alias("k", "draw")).select(
        F.xxhash64("k", "draw").alias("band"), "id")
    agreed = (shared(members).groupBy("id").agg(F.sort_array(F.collect_set("band")).alias("bands"))
              .select("id", "bands", F.posexplode("bands").alias("k", "one"))
              .select("id", "bands", "one", F.explode(F.slice("bands", F.col("k") + 2, F.lit(BANDS))).alias("other")))
    members = save(shared(agreed.select(F.xxhash64("one", "other").alias("band"), "id", "bands")).drop("n"), "members")
    wanted = members.select("id").distinct()

    def listed(column: pa.Array) -> list[pa.Array]:
        doc, shingle, count = shingles(column)
        cut = np.searchsorted(doc, np.arange(len(column) + 1))
        # The second and later ones of a shingle count as shingles of their own.
        again = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        low = (np.repeat(shingle, count) + (again << 16).astype(np.uint64)).astype(np.uint32)
        cut = np.concatenate([[0], np.cumsum(count)])[cut]
        return [pa.array([low[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])], pa.binary())]

    sets = save(annotate(docs.join(wanted, "id", "left_semi"), listed, "shingles binary")
                .select("row.id", "shingles"), "sets")
    groups = linked(members, sets, weights, least)
    roots = texts.join(groups, F.col("id") == F.col("node"), "left").select(
        "copy", F.coalesce("root", "id").alias("root"))
    return drawn.select("id", "copy").join(roots, "copy", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("root", "id").alias("group_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group (that with the smallest id, once), with its
    columns unchanged. Rows without an id stay."""
    kept = near_duplicates(docs).filter(F.col("doc_id").eqNullSafe(F.col("group_id"))).select("doc_id").distinct()
    kept = docs.join(kept, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return kept.union(docs.filter("doc_id IS NULL"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document, and whether it is the one to keep."""
    groups = near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("kept", F.col("doc_id") == F.col("group_id"))
