"""What the two finders of repeated text share: the exchange of hashed places,
and texts without their repeated parts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package, task_count
from .packed import slices
from .storage import save

BUCKET_BYTES = 4 << 20   # of text for each bucket of hashes
FLUSH = 1 << 20          # places that a task gathers before it sends them
PLACE = "id long, place long, first_id long, first_place long, length long"


def pack(values: np.ndarray, width: int = 8) -> bytes:
    """The low ``width`` bytes of each value, all first bytes first: bytes that
    hardly change then stand together and compress well."""
    return np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpack(parts: list[bytes], width: int = 8) -> np.ndarray:
    out = np.zeros((sum(map(len, parts)) // width, 8), np.uint8)
    at = 0
    for part in parts:
        count = len(part) // width
        out[at:at + count, :width] = np.frombuffer(part, np.uint8).reshape(width, count).T
        at += count
    return out.view(np.uint64).ravel()


def smallest_of_equal(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Only the row with the smallest id of those with equal texts."""
    _, text = np.unique(batch.column("text").dictionary_encode().indices.to_numpy(), return_inverse=True)
    order = np.lexsort([batch.column("id").to_numpy(), text])
    return batch.take(pa.array(np.sort(order[np.unique(text[order], return_index=True)[1]])))


def distinct_texts(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """(id, first_id), where ``first_id`` is the smallest id with the same text;
    and ``docs`` as (id, text), with null texts empty."""
    docs = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    copies = save(docs.select("id", F.md5("text").alias("copy")), "copies")
    first = copies.groupBy("copy").agg(F.min("id").alias("first_id"))
    return (save(copies.join(first, "copy").select("id", "first_id").distinct(), "firsts"),
            docs)


def repeated(hashes: np.ndarray, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries whose hash occurs under several ids, and for each the entry
    with the smallest id and place that has its hash."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    order = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
    order = order[np.lexsort([at[order], ids[order], hashes[order]])]
    if not len(order):
        return order, order
    new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    several = np.bincount(first, ids[order] != ids[order[first]], len(order))[first] > 0
    return order[several], order[first[several]]


def stretches(ids: np.ndarray, at: np.ndarray, first_ids: np.ndarray, first_at: np.ndarray) -> np.ndarray:
    """The columns of ``PLACE``, with places that follow one another, as do
    their first places, as one row."""
    order = np.lexsort([at, ids])
    columns = np.stack([x[order].astype(np.int64) for x in (ids, at, first_ids, first_at)])
    new = np.flatnonzero(np.concatenate([[True], (np.diff(columns) != [[0], [1], [0], [1]]).any(axis=0)]))[:len(ids)]
    return np.vstack([columns[:, new], np.diff(np.append(new, len(ids)))])


def bucket_count(texts: DataFrame) -> int:
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(task_count(texts.sparkSession), size // BUCKET_BYTES + 1)


def place_rows(found: np.ndarray) -> pa.Table:
    return pa.table([pa.array(x) for x in found], names=[part.split()[0] for part in PLACE.split(", ")])


def repeated_places(texts: DataFrame, places: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]],
                    told: Callable[[np.ndarray], pa.Table] = place_rows, schema: str = PLACE, buckets: int | None = None,
                    once: bool = True) -> DataFrame:
    """The places whose hash also occurs in another text, with the first place
    that has it (smallest id, then smallest place) or, for later texts of one
    task, the first place in that task. ``length`` places follow one another.
    ``told`` makes the rows of ``schema`` from the columns of ``PLACE``. With
    ``once``, equal texts that arrive together are looked at once.

    ``places`` gives row, place and hash for a slice of texts. They travel as
    packed arrays, a few million to a bucket, and each bucket is sorted once.
    A task first settles what its own texts share: of the texts with one hash,
    only the first sends its places. A passage that very many documents hold
    thus reaches its bucket once for each task's load, not for each document.
    """
    buckets = buckets or bucket_count(texts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            ids, at, hashes = (np.concatenate(x) for x in zip(*held))
            shared, first = repeated(hashes, ids, at)
            settled = stretches(ids[shared], at[shared], ids[first], at[first])
            open_ = np.ones(len(ids), bool)
            open_[shared[ids[shared] != ids[first]]] = False
            ids, at, hashes = ids[open_], at[open_], hashes[open_]
            bucket = (hashes % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            used, first = np.unique(bucket[order], return_index=True)
            cuts = [*first, len(order)]
            columns = [[pack(x[order[a:b]], width) for a, b in zip(cuts[:-1], cuts[1:])]
                       for x, width in ((hashes // np.uint64(buckets), 7), (ids, 8), (at, 5))]
            columns.append([pack(part.ravel()) for part in np.array_split(settled, len(used), axis=1)])
            yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(c, pa.binary()) for c in columns]],
                                             ["bucket", "hashes", "ids", "places", "settled"])

        for batch in batches:
            for part in slices(smallest_of_equal(batch) if once else batch, size=1 << 19):
                row, at, hashes = places(part.column("text"))
                held.append((part.column("id").to_numpy()[row], at, hashes))
                count += len(at)
                if count >= FLUSH:
                    yield from flush()
                    held, count = [], 0
        if count:
            yield from flush()

    def match(table: pa.Table) -> pa.Table:
        hashes, ids, at = (unpack(table.column(c).to_pylist(), width) for c, width in
                           (("hashes", 7), ("ids", 8), ("places", 5)))
        ids, at = ids.view(np.int64), at.view(np.int64)
        shared, first = repeated(hashes, ids, at)
        found = np.stack([ids[shared], at[shared], ids[first], at[first], np.ones(len(shared), np.int64)])
        settled = [unpack([part]).view(np.int64).reshape(5, -1) for part in table.column("settled").to_pylist()]
        return told(np.hstack([found, *settled]))

    ship_package(texts.sparkSession)
    sent = texts.select("id", "text").filter("id IS NOT NULL").mapInArrow(send, "bucket int, hashes binary, ids binary, places binary, settled binary")
    return sent.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(match, schema)


def spans_of(ids: DataFrame, name: str = "spans") -> DataFrame:
    """The (start, end) rows of each id as one list."""
    return ids.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(name))
