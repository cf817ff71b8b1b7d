"""Removal of long repeated passages through a De Bruijn graph of words.

Every run of 13 words is an edge of the graph, known by its hash. Edges that
several documents hold keep their source coordinates: an earlier document and
the place there that has them. Along a document, the edges that follow one another
or overlap are compacted to the span of words that earlier documents already
have. Those words are removed from the later document.

Texts are judged as they came in, not by what is left of others. Null and
blank texts have no words. Of equal texts, the one with the smallest id keeps
its words; repeated rows with one id are the same document. A row without an id
is kept whole, and no other row is compared with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .packed import Words, mix
from .repeats import bucket_count, pack, repeated_places, unpack
from .storage import read_documents, save

WINDOW = 13


def edges(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = Words(column)
    hashes, at = words.windows(WINDOW)
    return words.doc[at], at - words.first[words.doc[at]], hashes


def compact(places: np.ndarray) -> np.ndarray:
    """The columns id, start and end (after the last word) of the paths along
    each document, made of edges that follow one another or overlap."""
    own, place, _, _, length = places[:, np.lexsort([places[1], places[0]])]
    end = place + length + WINDOW - 1
    # Of one document, the furthest end so far; a later start beyond it begins a new span.
    document = np.cumsum(np.concatenate([[0], own[1:] != own[:-1]])[:len(own)])
    reach = np.maximum.accumulate(end + document * (1 << 40)) - document * (1 << 40)
    new = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (place[1:] > reach[:-1])])[:len(own)])
    return np.stack([own[new], place[new], reach[np.append(new[1:], len(own))[:len(new)] - 1]])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``id`` and the ``spans`` (start, end) of words that earlier documents have.

    The edges' places travel to their document's group as packed arrays. A group
    holds whole documents, so its size does not depend on how many share a passage."""
    buckets = bucket_count(docs)
    groups = buckets // 8 + 1

    def told(places: np.ndarray) -> pa.Table:
        places = places[:, places[0] > places[2]]
        group = (mix(places[0].view(np.uint64)) % np.uint64(groups)).astype(np.int32)
        order = np.lexsort([places[1], places[0], group])
        used, first = np.unique(group[order], return_index=True)
        cuts = [*first, len(order)]
        packed = [pack(places[:, order[a:b]].ravel()) for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table({"part": used, "places": pa.array(packed, pa.binary())})

    def join(table: pa.Table) -> pa.Table:
        parts = [unpack([part]).view(np.int64).reshape(5, -1) for part in table.column("places").to_pylist()]
        own, start, end = compact(np.hstack(parts))
        first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]])[:len(own)])
        spans = pa.StructArray.from_arrays([pa.array(start), pa.array(end)], ["start", "end"])
        return pa.table({"id": own[first], "spans": pa.ListArray.from_arrays(pa.array(np.append(first, len(own)).astype(np.int32)), spans)})

    found = repeated_places(docs, edges, told, "part int, places binary", buckets, once=False)
    return (found.repartition(groups, "part").groupBy("part")
            .applyInArrow(join, "id long, spans array<struct<start: long, end: long>>"))


def cut(batch_text: pa.Array, spans: list) -> list[pa.Array]:
    """Words, removed words and the text that stays, for each text."""
    words, out = Words(batch_text), ([], [], [])
    for row, (count, first) in enumerate(zip(words.counts, words.first)):
        keep = np.ones(count, bool)
        for span in spans[row] or ():
            keep[span["start"]:span["end"]] = False
        at = first + np.flatnonzero(keep)
        data = words.data[words.at[row]:words.at[row + 1]].tobytes()
        base = words.at[row]
        kept = b" ".join([data[a:b] for a, b in zip((words.start[at] - base).tolist(), (words.end[at] - base).tolist())])
        for values, value in zip(out, (int(count), int(count - keep.sum()), kept.decode()), strict=True):
            values.append(value)
    return [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.string())]


def remove_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_words, n_removed, and the ``kept`` words joined by spaces."""
    docs = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marked = docs.join(save(repeated_spans(docs), "spans"), "id", "left").select("id", "text", "spans")

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *cut(batch.column("text"), batch.column("spans").to_pylist())],
                ["doc_id", "n_words", "n_removed", "kept"])

    return marked.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the rest."""
    found = remove_passages(read_documents(spark, data_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
