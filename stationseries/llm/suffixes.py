"""Removal of repeated byte strings by a distributed merge of sorted suffixes.

Sorting every suffix of a corpus is out of reach, so each text gives only its
anchors: the places of the smallest hash in every stretch as long as a match.
Equal strings have equal anchors, wherever they stand. Anchors whose hash
occurs in one text alone can't be part of a match and drop out.

Every task sorts the suffixes at its anchors and sends them front-coded, each
as the length it shares with the one before and its remaining bytes. A loser
tree merges these runs; it knows how much of each suffix agrees with the last
one it gave out and compares only what follows. In the merged order, suffixes
that share enough bytes stand together, and together with the bytes before
the anchor they tell which strings an earlier document already has.

Null texts are empty. Of equal texts of at least 50 bytes, the one with the
smallest id keeps its bytes. Matches never cross documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package, task_count
from .packed import byte_windows, column_bytes, mix
from .repeats import distinct_texts, repeated_places, spans_of
from .storage import read_documents, save

LENGTH = 50                # bytes of a repeated string
SEED = 20                  # bytes that are hashed to choose anchors
REACH = LENGTH - SEED      # bytes of a string before its anchor, at most
RUN = "bucket int, shared binary, rest binary, ids binary, places binary, lefts binary, starts binary, ends binary"


def anchors(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all 50-byte strings within texts, their hashes, and the first
    and last start of the strings that have them."""
    seeds = byte_windows(data, SEED)
    count = len(data) - LENGTH + 1
    if count <= 0:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.uint64, np.int64, np.int64))
    # The hash above, the place below: the smallest value is the leftmost of the smallest hashes.
    bits = np.uint64(len(data).bit_length())
    low = ((seeds >> bits) << bits) | np.arange(len(seeds), dtype=np.uint64)
    width = 1
    while width < REACH + 1:
        step = min(width, REACH + 1 - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    start = np.arange(count)
    whole = start + LENGTH <= at[np.searchsorted(at, start, side="right").clip(max=len(at) - 1)]
    start = start[whole]
    anchor = (low[:count][whole] & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))[:len(anchor)]
    last = np.append(new[1:], len(anchor)) - 1
    return anchor[new], seeds[anchor[new]], start[new], start[last[:len(new)]]


def places(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, at = column_bytes(column)
    anchor, hashes, _, _ = anchors(data, at)
    row = np.searchsorted(at, anchor, side="right") - 1
    return row, anchor - at[row], hashes


def shared_bytes(one: bytes, other: bytes) -> int:
    """The length of the common prefix."""
    size = min(len(one), len(other))
    differs = int.from_bytes(one[:size]) ^ int.from_bytes(other[:size])
    return size - (differs.bit_length() + 7) // 8


def merge(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int]]:
    """Merges sorted runs of (shared length, remaining bytes) with a loser tree.

    Gives the run of each next suffix, and the length it shares with the one
    before. Every waiting suffix carries the length it shares with the winner
    it lost to: the longer that is, the smaller the suffix, and only equal
    lengths need a look at the bytes that follow.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    text: list[bytes | None] = [None] * size
    known = [0] * size

    def advance(run: int) -> None:
        step = next(runs[run], None) if run < len(runs) else None
        if step is None:
            text[run], known[run] = None, -1
        else:
            known[run] = step[0]
            text[run] = (text[run] or b"")[:step[0]] + step[1]

    def play(one: int, other: int) -> tuple[int, int]:
        """The winner and the loser."""
        if known[one] != known[other]:
            return (one, other) if known[one] > known[other] else (other, one)
        if known[one] < 0:
            return one, other
        from_, a, b = known[one], text[one], text[other]
        a, b = a[from_:], b[from_:]
        winner, loser = (one, other) if a <= b else (other, one)
        known[loser] = from_ + shared_bytes(a, b)
        return winner, loser

    for run in range(size):
        advance(run)
    losers = [0] * size
    level = list(range(size))
    while len(level) > 1:
        half = len(level) // 2
        games = [play(level[2 * k], level[2 * k + 1]) for k in range(half)]
        losers[half:2 * half] = [loser for _, loser in games]
        level = [winner for winner, _ in games]
    winner = level[0]
    while text[winner] is not None:
        yield winner, known[winner]
        advance(winner)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def sorted_runs(docs: DataFrame, buckets: int) -> DataFrame:
    """The front-coded suffixes at the marked anchors (``marks``) of each text."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, list] = {}
            for row in range(batch.num_rows):
                own, text = batch.column("id")[row].as_py(), batch.column("text")[row].as_py().encode()
                data = np.frombuffer(text, np.uint8)
                anchor, hashes, first, last = anchors(data, np.array([0, len(data)]))
                use = np.isin(anchor, batch.column("marks")[row].values.to_numpy())
                for at, bucket, a, b in zip(anchor[use].tolist(), (hashes[use] % np.uint64(buckets)).tolist(),
                                            first[use].tolist(), last[use].tolist()):
                    found.setdefault(bucket, []).append(
                        (text[at:at + LENGTH], own, at, text[max(0, at - REACH):at].rjust(REACH, b"\0"), at - b, at - a))
            out = []
            for bucket, run in found.items():
                run.sort()
                shared = [0, *[shared_bytes(a[0], b[0]) for a, b in zip(run[:-1], run[1:])]]
                rest = b"".join(bytes([len(x[0]) - n]) + x[0][n:] for x, n in zip(run, shared))
                _, ids, at, lefts, starts, ends = zip(*run)
                out.append((bucket, bytes(shared), rest, np.array(ids, np.int64).tobytes(), np.array(at, np.int64).tobytes(),
                            b"".join(lefts), bytes(starts), bytes(ends)))
            names = [part.split()[0] for part in RUN.split(", ")]
            columns = list(zip(*out)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), *[pa.array(c, pa.binary()) for c in columns[1:]]], names)

    return docs.select("id", "text", "marks").mapInArrow(send, RUN)


def decode(shared: bytes, rest: bytes) -> Iterator[tuple[int, bytes]]:
    at = 0
    for known in shared:
        end = at + 1 + rest[at]
        yield known, rest[at + 1:end]
        at = end


def match(table: pa.Table) -> pa.Table:
    """The byte ranges (id, start, end) of a bucket's strings that an earlier document has."""
    rows = table.to_pylist()
    order, shared, at = [], [], [0] * len(rows)
    base = np.concatenate([[0], np.cumsum([len(r["shared"]) for r in rows])]).tolist()
    for run, known in merge([decode(r["shared"], r["rest"]) for r in rows]):
        order.append(base[run] + at[run])
        shared.append(known)
        at[run] += 1
    order, shared = np.array(order, np.int64), np.array(shared)
    column = lambda name, kind: np.frombuffer(b"".join(r[name] for r in rows), kind)[order]
    ids, place, first, last = column("ids", np.int64), column("places", np.int64), column("starts", np.uint8), column("ends", np.uint8)
    left = np.frombuffer(b"".join(r["lefts"] for r in rows), np.uint8).reshape(-1, REACH)[order]
    found, before = [], np.zeros(len(ids), np.uint64)
    for offset in range(REACH + 1):  # bytes of the string before its anchor
        if offset:
            before = mix(before + left[:, REACH - offset] + np.uint64(offset))
        use = np.flatnonzero((first <= offset) & (offset <= last))
        right = np.cumsum(shared < LENGTH - offset).astype(np.uint64)
        key = mix(before[use] ^ mix(right[use]))
        ranked = np.lexsort([ids[use], key])
        new = np.concatenate([[True], key[ranked][1:] != key[ranked][:-1]])[:len(ranked)]
        smallest = ids[use][ranked][new][np.cumsum(new) - 1] if len(ranked) else ids[:0]
        hit = use[ranked[ids[use][ranked] > smallest]]
        found.append((ids[hit], place[hit] - offset))
    ids, start = (np.concatenate(x) for x in zip(*found))
    ranked = np.lexsort([start, ids])
    ids, start = ids[ranked], start[ranked]
    new = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (start[1:] > start[:-1] + 1)]))[:len(ids)]
    end = start[np.append(new[1:], len(ids))[:len(new)] - 1] + LENGTH
    return pa.table([pa.array(ids[new]), pa.array(start[new]), pa.array(end)], names=["id", "start", "end"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the ``kept`` bytes."""
    firsts, docs = distinct_texts(docs, key, text)
    spark, size = docs.sparkSession, docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(task_count(spark), size // (8 << 20) + 1)
    originals = firsts.filter("id = first_id").select("id")
    marked = F.explode(F.sequence("place", F.col("place") + F.col("length") - 1))
    marks = (repeated_places(docs, places).select("id", marked.alias("place")).join(originals, "id", "left_semi")
             .groupBy("id").agg(F.collect_set("place").alias("marks")))
    runs = sorted_runs(docs.join(save(marks, "marks"), "id"), buckets)
    ship_package(spark)
    spans = save(runs.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(match, "id long, start long, end long"), "spans")
    marked = (docs.join(firsts, "id", "left").join(spans_of(spans), "id", "left")
              .select("id", "text", "spans", (F.col("id") != F.col("first_id")).alias("copy")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for own, value, spans, copy in zip(*[batch.column(c).to_pylist() for c in ("id", "text", "spans", "copy")]):
                data = np.frombuffer(value.encode(), np.uint8)
                gone = np.zeros(len(data) + 2, bool)
                gone[1:-1] = bool(copy) and len(data) >= LENGTH
                for span in spans or ():
                    gone[span["start"] + 1:span["end"] + 1] = True
                out.append((own, len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), data[~gone[1:-1]].tobytes()))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns[:4]], pa.array(columns[4], pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return marked.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier ones, and a digest of the rest."""
    found = remove_repeats(read_documents(spark, data_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
