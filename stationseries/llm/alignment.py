"""Alignment of two tokenizers' tokens, and how firmly the corpus links them.

Both tokenizers cut the same bytes into tokens. All tokens of a text, of either
kind, are sorted by their first byte; where a token starts at or after the
furthest end so far, both tokenizers have a boundary and a new group begins.
Within a group, every token of the one kind is linked with every token of the
other. A pair of ids counts as often as there are documents that link it.

The space that the second tokenizer puts before a text is given to the first
one too. Null and empty texts, and texts whose tokens do not spell them
exactly, have no tokens. Repeated rows are separate documents.

Where both tokenizers always cut before the space between two words, words are
encoded one by one, and each worker remembers the last ones it met.

A link's count is looked up in a sorted table of the pairs that several
documents link. A task holds at most ``PART`` of them at a time; where there are
more, the documents pass by once for each part.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .packed import annotate
from .repeats import pack, unpack
from .storage import read_documents, save

PART = 4_000_000      # pairs that a task looks up at a time
HELD = 4_000_000      # pairs that a task counts before it sends them
WIDE = 256            # links of a group that are listed one by one
KNOWN = 400_000       # words whose tokens a worker remembers
APART = re.compile("(?<=[!-~]) (?=[!-~])")
SEPARATORS = [",", "|", ";", ""]


def byte_letters() -> dict[str, int]:
    """The letter by which a byte-level vocabulary writes each byte: printable
    bytes stand for themselves, the others for the letters from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoders:
    """A byte-level tokenizer (JSON) and a SentencePiece model, with the bytes of all their tokens."""

    def __init__(self, one: bytes, other: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.one = Tokenizer.from_str(one.decode())
        self.one.encode_special_tokens = True
        self.other = SentencePieceProcessor(model_proto=other)
        letters, vocabulary = byte_letters(), self.one.get_vocab()
        self.one_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, at in vocabulary.items():
            self.one_bytes[at] = bytes(letters[c] for c in token)
        self.other_bytes = [self._piece(i) for i in range(self.other.get_piece_size())]
        self.sizes = [np.array([len(b) for b in table]) for table in (self.one_bytes, self.other_bytes)]
        most = max(len(self.one_bytes), len(self.other_bytes))
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        self.apart = self._apart()
        self.written = [f"{i}{s}" for i in range(most) for s in SEPARATORS]

    def _piece(self, at: int) -> bytes:
        piece = self.other.id_to_piece(at)
        return bytes([int(piece[3:5], 16)]) if self.other.is_byte(at) else piece.replace("▁", " ").encode()

    def _apart(self) -> bool:
        """Whether both tokenizers always cut before a single space between visible ASCII characters."""
        split = json.loads(self.one.to_str())["pre_tokenizer"] or {}
        pieces = map(self.other.id_to_piece, range(self.other.get_piece_size()))
        return split.get("type") == "ByteLevel" and split.get("use_regex", True) and not any("▁" in p.lstrip("▁") for p in pieces)

    def _learn(self, parts: list[str]) -> None:
        """Keep the ids of both tokenizers for each part, or None where they do not spell it."""
        spaced = [" " + part for part in parts]
        raw = [text.encode() for text in spaced]
        lists = [[e.ids for e in self.one.encode_batch(spaced, add_special_tokens=False)], self.other.encode(parts, num_threads=1)]
        kinds = [cut(ids, raw, *own) for ids, own in zip(lists, ((self.one_bytes, self.sizes[0]), (self.other_bytes, self.sizes[1])))]
        for part, a, b in zip(parts, *kinds, strict=True):
            self.known[part] = (a, b) if a and b else None

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of both kinds for all texts in a row, and their number in each
        text; none for a text that the tokenizers do not spell."""
        parts = [(APART.split(text) if self.apart else [text]) if text else [] for text in texts]
        if len(self.known) > KNOWN:
            self.known.clear()
        self._learn(list({part for some in parts for part in some if part not in self.known}))
        found = [[self.known[part] for part in some] for some in parts]
        found = [[] if None in some else some for some in found]
        data = [[b"".join([pair[kind] for pair in some]) for some in found] for kind in (0, 1)]
        return ([np.frombuffer(b"".join(some), np.uint32).astype(np.int64) for some in data],
                [np.array([len(x) // 4 for x in some], np.int64) for some in data])


def cut(lists: list[list[int]], raw: list[bytes], table: list[bytes], sizes: np.ndarray) -> list[bytes | None]:
    """Each list of ids as packed 32-bit numbers, or None where its tokens do not spell the ``raw`` text."""
    ids = np.fromiter(itertools.chain.from_iterable(lists), np.uint32)
    spelled, packed = b"".join(map(table.__getitem__, ids.tolist())), ids.tobytes()
    ends = np.cumsum([0, *map(len, lists)])
    at = np.concatenate([[0], np.cumsum(sizes[ids])])[ends].tolist()
    return [packed[4 * a:4 * b] if spelled[c:d] == text else None for (a, b), (c, d), text in
            zip(itertools.pairwise(ends.tolist()), itertools.pairwise(at), raw, strict=True)]


@functools.lru_cache(maxsize=1)
def encoders(one: bytes, other: bytes) -> Encoders:
    return Encoders(one, other)


def coalesce(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The group of each interval; groups break where an interval starts at or
    after the end of all before it."""
    order = np.lexsort([start])
    reach = np.maximum.accumulate(end[order])
    new = np.ones(len(order), bool)
    new[1:] = start[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    return group


def links(ids: list[np.ndarray], groups: list[np.ndarray], n_groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group, both ids and number of all links. Where a group has many, equal ones are one row."""
    (a, b), (of_a, of_b) = ids, groups
    n_a, n_b = (np.bincount(g, minlength=n_groups) for g in groups)
    first_a, first_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    wide = n_a * n_b > WIDE
    repeats = np.where(wide, 0, n_b)[of_a]
    left = np.repeat(np.arange(len(a)), repeats)
    right = first_b[of_a[left]] + np.arange(len(left)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    found = [(of_a[left], a[left], b[right], np.ones(len(left), np.int64))]
    for g in np.flatnonzero(wide):
        (one, times), (other, more) = (np.unique(x[f[g]:f[g] + n[g]], return_counts=True) for x, f, n in
                                       ((a, first_a, n_a), (b, first_b, n_b)))
        found.append((np.full(len(one) * len(other), g), np.repeat(one, len(other)), np.tile(other, len(one)),
                      np.outer(times, more).ravel()))
    group, one, other, n = (np.concatenate(x) for x in zip(*found))
    return group, one, other, n


def write_groups(ids: list[np.ndarray], groups: list[np.ndarray], doc_of: np.ndarray, rows: int, written: list[str]) -> list[str]:
    """``a1,a2|b1;a3|b2,b3`` for each text: groups split by ``;``, the two kinds by ``|``."""
    place = np.concatenate([groups[0] * 2, groups[1] * 2 + 1])
    order = np.argsort(place, kind="stable")
    place, token = place[order], np.concatenate(ids)[order]
    doc = doc_of[place // 2]
    after = np.full(len(place), 3)
    after[:-1] = np.where(doc[1:] != doc[:-1], 3, np.where(place[1:] // 2 != place[:-1] // 2, 2, place[1:] != place[:-1]))
    parts = list(map(written.__getitem__, (token * len(SEPARATORS) + after).tolist()))
    cuts = np.searchsorted(doc, np.arange(rows + 1)).tolist()
    return ["".join(parts[a:b]) for a, b in itertools.pairwise(cuts)]


def align(column: pa.Array, both: Encoders, digest: bool) -> list[pa.Array]:
    """Per text: tokens of both kinds, groups, links, the groups in writing (or
    their SHA-256), and its different pairs of ids with the number of links of each."""
    (ids, counts), rows = both.encode(column.to_pylist()), len(column)
    sizes = [size[x] for size, x in zip(both.sizes, ids)]
    end = np.concatenate([np.cumsum(size) for size in sizes])
    group = coalesce(end - np.concatenate(sizes), end)
    groups = [group[:len(ids[0])], group[len(ids[0]):]]
    n_groups = int(group.max(initial=-1)) + 1
    doc_of = np.zeros(n_groups, np.int64)
    doc_of[groups[0]] = np.repeat(np.arange(rows), counts[0])
    written = write_groups(ids, groups, doc_of, rows, both.written)
    if digest:
        written = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in written]

    at, one, other, n = links(ids, groups, n_groups)
    vocabulary = np.uint64(len(both.other_bytes))
    key = (doc_of[at].astype(np.uint64) << np.uint64(48)) | (one.astype(np.uint64) * vocabulary + other.astype(np.uint64))
    order = np.argsort(key)
    key = key[order]
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
    times = np.add.reduceat(n[order], new) if len(new) else n
    cuts = np.searchsorted(key[new], np.arange(rows + 1).astype(np.uint64) << np.uint64(48))
    pair = key[new] & np.uint64((1 << 48) - 1)
    n_links = np.bincount(doc_of[at], n, rows).astype(np.int64)
    return [pa.array(counts[0]), pa.array(counts[1]), pa.array(np.bincount(doc_of, minlength=rows)), pa.array(n_links),
            pa.array(written, pa.string()),
            *[pa.array([pack(x[a:b], 6) for a, b in itertools.pairwise(cuts)], pa.binary()) for x in (pair, times)]]


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair`` and the number ``n`` of documents that link it. Each task adds up its own first."""

    def summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        pair, n = (np.concatenate(x) for x in zip(*held))
        pair, at = np.unique(pair, return_inverse=True)
        return pair, np.bincount(at, n, len(pair)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                pairs = unpack(batch.column("pairs").to_pylist(), 6)
                held.append(np.unique(pairs, return_counts=True))
                size += len(held[-1][0])
            if held and (batch is None or size > HELD):
                held = [summed(held)]
                size = len(held[0][0])
                if batch is None or size > HELD // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(held[0][0].view(np.int64)), pa.array(held[0][1])], ["pair", "n"])
                    held, size = [], 0

    return aligned.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def add_counts(aligned: DataFrame, pairs: np.ndarray, counts: np.ndarray, best: np.ndarray, first: int, last: int,
               vocabulary: int) -> DataFrame:
    """Add to ``n_best`` and ``count_sum`` what the links of the first kind's ids from ``first`` up to ``last`` give.
    Pairs that are not in the sorted table are linked by one document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("pairs").to_pylist()
            pair, times = unpack(parts, 6).view(np.int64), unpack(batch.column("times").to_pylist(), 6).view(np.int64)
            doc = np.repeat(np.arange(len(parts)), [len(x) // 6 for x in parts])
            one = pair // vocabulary
            if (first, last) != (0, len(best)):
                use = (one >= first) & (one < last)
                pair, times, doc, one = pair[use], times[use], doc[use], one[use]
            n = np.ones(len(pair), np.int64)
            if len(pairs):
                at = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
                n = np.where(pairs[at] == pair, counts[at], n)
            sums = {"n_best": np.where(n == best[one], times, 0), "count_sum": times * n}
            columns = []
            for name in batch.schema.names:
                column = batch.column(name)
                if name in sums:
                    total = np.zeros(len(parts), np.int64)
                    np.add.at(total, doc, sums[name])
                    column = pa.array(column.to_numpy() + total)
                columns.append(column)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return aligned.mapInArrow(run, aligned.schema)


def align_documents(docs: DataFrame, folder: str | None = None, one: str = "byte_bpe_50k.json",
                    other: str = "piece_bpe_32k.model", digest: bool = False, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, tokens of both kinds, groups, links, links that
    are the most common ones of their first id, the sum of all links' counts,
    and ``groups`` in writing or as a digest.

    The tokenizers' files ``one`` and ``other`` lie in ``folder`` (by default
    that named by TOKENIZER_DIR), which only the driver reads.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (one, other):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    size = Encoders(*files)
    vocabulary, kinds = len(size.other_bytes), len(size.one_bytes)
    ship_package(docs.sparkSession)
    aligned = save(annotate(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")),
                            lambda column: align(column, encoders(*files), digest),
                            "n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary")
                   .select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times",
                           F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")), "aligned")

    counted = save(count_pairs(aligned), "pairs").withColumn("one", F.expr(f"CAST(pair DIV {vocabulary} AS INT)"))
    # One row for each id of the first vocabulary.
    ids = counted.groupBy("one").agg(F.max("n").alias("best"), F.count_if(F.col("n") > 1).alias("shared")).toArrow()
    best, shared = np.zeros(kinds, np.int64), np.zeros(kinds, np.int64)
    best[ids.column("one").to_numpy()] = ids.column("best").to_numpy()
    shared[ids.column("one").to_numpy()] = ids.column("shared").to_numpy()
    part = np.cumsum(shared) // PART
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), kinds]
    for first, last in itertools.pairwise(cuts):
        table = counted.filter((F.col("one") >= first) & (F.col("one") < last) & (F.col("n") > 1)).select("pair", "n").toArrow()
        pairs, counts = (table.column(c).to_numpy() for c in ("pair", "n"))
        order = np.argsort(pairs)
        aligned = add_counts(aligned, pairs[order], counts[order], best, first, last, vocabulary)
        if last < kinds:
            aligned = save(aligned, "aligned")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the two vocabularies cut every document, and a digest of the groups."""
    return align_documents(read_documents(spark, data_dir), digest=True).withColumnRenamed("groups", "groups_sha256")
