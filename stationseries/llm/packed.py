"""Vectorised reading of text columns inside tasks.

The functions take one Arrow string column and work on its raw UTF-8 buffer,
so that a task tokenises and hashes megabytes of text with a few NumPy passes
instead of one Python object per word. Texts are never cut: a slice of a
column always holds whole documents.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_SEED = 20_011

# Rows of a slice at most, so that a row number fits in 16 bits.
MOST_ROWS = 60_000

# Separators of the two word classes: ASCII white space, and every ASCII
# character that is not a letter or digit.
SPACE = bytes([0x20, *range(0x09, 0x0E)])
PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_SEED))


@functools.lru_cache(maxsize=4)
def _powers(bits: int, inverse: bool) -> np.ndarray:
    base = np.uint64(pow(int(_BASE), -1, 1 << 64)) if inverse else _BASE
    steps = np.full(1 << bits, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base (or of its inverse) modulo 2^64."""
    return _powers(max(16, int(n).bit_length()), inverse)[:n]


def column_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the n + 1 offsets of its values; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(pa.scalar("", column.type))
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if large else np.int32
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, text: str = "text", size: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text each and whole rows."""
    if batch.num_rows == 0:
        return
    _, at = column_bytes(batch.column(text))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(at, at[first] + size, side="right")) - 1
        last = min(max(last, first + 1), first + MOST_ROWS, batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


class Words:
    """The words of a slice of documents.

    ``start`` and ``end`` are byte positions in ``data``; ``doc`` is each
    word's row and ``first`` the n + 1 word offsets of the rows.
    """

    def __init__(self, column: pa.Array, separators: bytes = SPACE, lower: bool = False):
        data, at = column_bytes(column)
        if lower:
            data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
        is_word = np.ones(256, bool)
        is_word[list(separators)] = False
        self.data, self.at = data, at
        inside = is_word[data]
        before = np.empty_like(inside)
        before[:1] = False
        before[1:] = inside[:-1]
        cuts = at[:-1][at[:-1] < len(data)]
        starts = inside & ~before
        starts[cuts] |= inside[cuts]
        ends = np.zeros(len(data) + 1, bool)
        ends[:-1] = before & ~inside
        ends[-1] = len(inside) > 0 and inside[-1]
        cuts = cuts[cuts > 0]
        ends[cuts] |= before[cuts]
        self.start, self.end = np.flatnonzero(starts), np.flatnonzero(ends)
        self.first = np.searchsorted(self.start, at)
        self.counts = np.diff(self.first)

    @functools.cached_property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @functools.cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, equal wherever the word stands."""
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_byte_codes()[self.data] * powers(len(self.data)), out=total[1:])
        value = (total[self.end] - total[self.start]) * powers(len(self.data) + 1, True)[self.start]
        return mix(value + (self.end - self.start).astype(np.uint64))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` consecutive words of one document,
        and the index of each run's first word."""
        count = len(self.start) - size + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        weights, total = powers(size), np.zeros(count, np.uint64)
        for k in range(size):
            total += self.hashes[k:k + count] * weights[k]
        at = np.arange(count)
        whole = at + size <= self.first[1:][self.doc[:count]]
        return mix(total[whole]), at[whole]


def byte_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all ``size``-byte strings of a buffer, by first byte."""
    count = len(data) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes()[data] * powers(len(data)), out=total[1:])
    return mix((total[size:] - total[:count]) * powers(count, True))


def annotate(docs: DataFrame, compute: Callable[[pa.Array], list[pa.Array]], schema: str,
             text: str = "text", size: int = 1 << 19) -> DataFrame:
    """``docs`` as a struct column ``row``, and the columns that ``compute``
    returns for slices of about ``size`` bytes of the texts."""
    fields = T.StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row")
            both = pa.RecordBatch.from_arrays([rows, pc.struct_field(rows, text)], ["row", "text"])
            for part in slices(both, size=size):
                yield pa.RecordBatch.from_arrays([part.column("row"), *compute(part.column("text"))],
                                                 ["row", *fields.names])

    ship_package(docs.sparkSession)
    packed = docs.select(F.struct("*").alias("row"))
    return packed.mapInArrow(run, T.StructType([*packed.schema.fields, *fields.fields]))


def tally(docs: DataFrame, count: Callable[[pa.Array], np.ndarray], cells: int, text: str = "text") -> np.ndarray:
    """The sum, over all texts, of the ``cells`` numbers that ``count`` returns
    for a slice. Each task adds up its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for batch in batches:
            for part in slices(batch, text):
                total += count(part.column(text))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "n"])

    ship_package(docs.sparkSession)
    rows = (docs.select(text).mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
            .toArrow())
    total = np.zeros(cells, np.int64)
    total[rows.column("cell").to_numpy()] = rows.column("n").to_numpy()
    return total
