"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots, each taking one block of one source's words.
The slot number times the golden ratio, modulo 1, falls into one source's part
of all slots, so every stretch of the schedule holds the sources in nearly
their final proportions. A source's slots, ranked, take the blocks of its
documents in a shuffled order, and start over when they run out.

Each source has its own block size, so that even the smallest one has enough
slots to meet its target; the number of slots grows with the corpus. Where a
target has fewer words than that, blocks are parts of a word.

Null and blank texts have size 0 and are never taken. Documents with a null
source form a source of their own. Equal rows are separate documents. The
source list (one row a source) is the only thing the driver sees.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .storage import read_documents, save

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2
SLOTS = 1 << 10          # of each source, at least
LARGEST_BLOCK = 1 << 12  # words
STRETCH = 1 << 16        # slots that are ranked together
BUCKETS = 4096
GOLDEN = (math.sqrt(5) - 1) / 2


def targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
            most: float = MOST) -> list[float]:
    """What each source gives: in proportion to its weight (repeating), all
    together ``share`` of all words, but none above ``most`` times its size;
    what is cut off goes to the others by weight."""
    given = [float(weights[i % len(weights)]) for i in range(len(sizes))]
    order = sorted(range(len(sizes)), key=lambda i: most * sizes[i] / given[i])
    left, weight, out = share * sum(sizes), sum(given), [0.0] * len(sizes)
    for i in order:
        out[i] = float(min(most * sizes[i], left * given[i] / weight))
        left, weight = left - out[i], weight - given[i]
    return out


def word_count(text: str) -> F.Column:
    blank = r"[\x20\x09-\x0D]+"
    words = F.split(F.btrim(F.col(text), F.lit(" \t\n\x0b\f\r")), blank)
    return F.when(F.col(text).isNull() | (words[0] == ""), 0).otherwise(F.size(words)).cast("long")


def block_size(goal: float) -> tuple[int, int]:
    """For a source with this target: the parts that each word counts as, and the parts in a block."""
    parts = max(1, math.ceil(SLOTS / goal)) if goal else 1
    return parts, min(max(1, int(goal * parts / SLOTS)), LARGEST_BLOCK)


def schedule(spark: SparkSession, slots: list[int], blocks: list[int]) -> DataFrame:
    """``slot``, ``source_no`` and ``block``: which block each slot of the mix
    takes, for the numbers of slots and blocks of each source."""
    total = sum(slots)
    bounds = [reached / total for reached in itertools.accumulate(slots[:-1])] if total else []
    point = (F.col("id") + 0.5) * GOLDEN
    point = point - F.floor(point)
    table = F.array(*map(F.lit, blocks)) if blocks else F.array(F.lit(0))
    source = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("point"))) if bounds else F.lit(0)
    dealt = (spark.range(total).select(F.col("id").alias("slot"), point.alias("point"))
             .select("slot", source.alias("source_no"), F.floor(F.col("slot") / STRETCH).alias("stretch")))

    # A source's slots before each stretch, and then within the stretch.
    before = F.sum("n").over(W.partitionBy("source_no").orderBy("stretch")) - F.col("n")
    stretches = (dealt.groupBy("source_no", "stretch").agg(F.count("*").alias("n"))
                 .select("source_no", "stretch", before.alias("before")))
    within = F.row_number().over(W.partitionBy("source_no", "stretch").orderBy("slot")) - 1
    return (dealt.withColumn("within", within).join(stretches, ["source_no", "stretch"])
            .withColumn("rank", F.col("before") + F.col("within"))
            .withColumn("n", table[F.col("source_no")]).filter(F.col("rank") < MOST * F.col("n"))
            .select("slot", "source_no", (F.col("rank") % F.col("n")).alias("block")))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """For each document: doc_id, source, size, source_size, target (both of its
    source) and taken (its words in the mix, repeats counted)."""
    spark = docs.sparkSession
    sized = save(docs.select(F.col(key).alias("doc_id"), F.col(source).cast("string").alias("source"),
                             word_count(text).alias("size")), "sizes")
    found = sorted(sized.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                   key=lambda r: (r.source is None, r.source))
    sizes = [r["size"] for r in found]
    goals = targets(sizes)
    cuts = [block_size(goal) for goal in goals]
    sources = spark.createDataFrame(
        [(i, r["source"], n, g, *cut) for i, (r, n, g, cut) in enumerate(zip(found, sizes, goals, cuts, strict=True))],
        "source_no int, name string, source_size long, target double, parts long, block_size long")

    # Words before each document in its source's shuffled order: first by
    # bucket of the order, then within the bucket.
    order = F.xxhash64(F.col("doc_id"), F.lit("order"))
    placed = (sized.join(sources, sized.source.eqNullSafe(sources.name)).drop("name")
              .withColumn("order", order).withColumn("bucket", F.pmod("order", F.lit(BUCKETS))))
    before = F.sum("words").over(W.partitionBy("source_no").orderBy("bucket")) - F.col("words")
    buckets = (placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
               .select("source_no", "bucket", before.alias("before")))
    within = W.partitionBy("source_no", "bucket").orderBy("order", "doc_id").rowsBetween(W.unboundedPreceding, 0)
    placed = (placed.withColumn("end", F.sum("size").over(within)).join(buckets, ["source_no", "bucket"])
              .withColumn("end", F.col("end") + F.col("before")).withColumn("start", F.col("end") - F.col("size"))
              .withColumn("row_no", F.monotonically_increasing_id()))
    placed = save(placed.select("row_no", "doc_id", "source", "source_no", "size", "source_size", "target",
                                "parts", "block_size", "start", "end"), "order")

    uses = (schedule(spark, [round(goal * parts / block) for goal, (parts, block) in zip(goals, cuts, strict=True)],
                     [-(-n * parts // block) for n, (parts, block) in zip(sizes, cuts, strict=True)])
            .groupBy("source_no", "block").agg(F.count("*").alias("times")))
    size, start, end = F.col("block_size"), F.col("start") * F.col("parts"), F.col("end") * F.col("parts")
    blocks = F.sequence(F.floor(start / size), F.floor((end - 1) / size))
    pieces = (placed.filter("size > 0").select("row_no", "source_no", "parts", "block_size", start.alias("start"),
                                               end.alias("end"), F.explode(blocks).alias("block"))
              .withColumn("held", F.least("end", (F.col("block") + 1) * size)
                          - F.greatest("start", F.col("block") * size)))
    taken = (pieces.join(uses, ["source_no", "block"]).groupBy("row_no")
             .agg(F.round(F.sum(F.col("held") * F.col("times")) / F.first("parts")).alias("taken")))
    return (placed.join(taken, "row_no", "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, to the nearest whole copy."""
    copies = (mix(docs).groupBy(F.col("doc_id").alias("mixed_id"))
              .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies")).filter("copies > 0"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("mixed"))
    return (rows.join(copies, F.col("mixed").eqNullSafe(F.col("mixed_id")))
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    return mix(read_documents(spark, data_dir))
