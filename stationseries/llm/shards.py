"""Sharding by a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized
table, and the shards take turns claiming the next free slot they prefer. The
shards then hold nearly equal numbers of slots, and adding or removing one
moves few slots between the others. A document's key hashes to a slot, so its
shard is one lookup in a table of fixed size, which is broadcast.

Rows with a null key share one slot; repeated rows go to the same shard.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_documents

SLOTS = 65_537  # a prime, so that any step visits every slot
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def lookup_table(shards: tuple[str, ...], slots: int = SLOTS) -> list[int]:
    """The index of the shard that holds each slot; ``slots`` must be prime."""
    if not 0 < len(shards) <= slots:
        raise ValueError("there must be at least one shard and no more shards than slots")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        orders.append((int.from_bytes(digest[:8]) % slots, int.from_bytes(digest[8:16]) % (slots - 1) + 1))
    table, tried, taken = [-1] * slots, [0] * len(shards), 0
    while True:
        for shard, (start, step) in enumerate(orders):
            while table[slot := (start + tried[shard] * step) % slots] >= 0:
                tried[shard] += 1
            table[slot] = shard
            taken += 1
            if taken == slots:
                return table


def assign_shards(docs: DataFrame, shards: tuple[str, ...] = SHARDS, key: str = "doc_id",
                  slots: int = SLOTS) -> DataFrame:
    """``docs`` with the columns ``slot`` and ``shard``, replacing any of those names."""
    rows = [(slot, shards[i]) for slot, i in enumerate(lookup_table(shards, slots))]
    table = docs.sparkSession.createDataFrame(rows, "slot int, shard string")
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("slot", "shard")]
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots)).cast("int")
    return (docs.select(F.struct("*").alias("row"), slot.alias("slot"))
            .join(F.broadcast(table), "slot").select(*kept, "slot", "shard"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its slot and shard."""
    return assign_shards(read_documents(spark, data_dir))
