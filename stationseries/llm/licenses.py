"""License scan: phrases, and an exact set-similarity join with license texts.

A text block is a window of a quarter more words than the template has, which
starts at any of the template's words and runs across line breaks. It matches
when it holds at least four fifths of the template's distinct words, among them
all that tell licenses apart, and no word that makes it another license. The
join is exact but looks at few blocks:

* words are ordered by how often they occur in all documents, rarest first;
* prefix filter: a matching block holds one of the template's rarest words,
  since it may miss no more than a fifth of them;
* length and position filter: from its start on, a block must have enough
  words of the template.

Only blocks that pass these are compared word by word. Of overlapping matches
with one template, the best counts.

Null and blank texts have no words and no labels. Repeated rows are judged
alike.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .packed import PUNCTUATION, Words, annotate, tally
from .storage import read_documents

# Phrases that name a license by themselves, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Sentences by which texts and programs declare a license, and their labels.
TEMPLATES = {
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0",
    "Licensed under the Apache License, version 2.0.": "apache-2.0",
    "Licensed under CC BY 4.0.": "cc-by-4.0",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Licensed under CC BY-SA 4.0.": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by-4.0",
    "Released under the MIT License.": "mit-notice",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files": "mit-text",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
    "To the extent possible under law, the author has waived all copyright and related rights to this work": "cc0",
}
SHARE = 0.8

# Words that a block must hold if the template does, since they name the license or its version.
NAMES = "gnu apache mit mozilla cc creative commons attribution nc sa 2 3 4"
# Words that make a text another license if the template doesn't hold them.
VARIANTS = "nc nd sa noncommercial noderivatives noderivs sharealike lesser affero"


@dataclass(frozen=True)
class Templates:
    """Template words as numbers in order of frequency (0 is the rarest);
    ``words[i]`` are the sorted numbers of template ``i``, ``sizes[i]`` is its
    length in words."""

    hashes: np.ndarray
    number: np.ndarray
    words: list[np.ndarray]
    labels: list[str]
    sizes: list[int]
    names: np.ndarray
    variants: np.ndarray


def _hashes(texts: list[str]) -> list[np.ndarray]:
    words = Words(pa.array(texts, pa.string()), PUNCTUATION, lower=True)
    return [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]


def count_words(docs: DataFrame, vocabulary: np.ndarray, text: str = "text") -> np.ndarray:
    """How many of all words are each word of the sorted ``vocabulary``."""

    def count(column: pa.Array) -> np.ndarray:
        words = Words(column, PUNCTUATION, lower=True)
        at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
        return np.bincount(at[vocabulary[at] == words.hashes], minlength=len(vocabulary))

    return tally(docs, count, len(vocabulary), text)


def order_templates(docs: DataFrame, templates: dict[str, str], text: str = "text") -> Templates:
    words = _hashes(list(templates))
    names, variants = _hashes([NAMES, VARIANTS])
    hashes = np.unique(np.concatenate([*words, names, variants]))
    number = np.empty(len(hashes), np.int64)
    number[np.lexsort([hashes, count_words(docs, hashes, text)])] = np.arange(len(hashes))
    own, (names, variants) = ([np.unique(number[np.searchsorted(hashes, w)]) for w in some]
                              for some in (words, (names, variants)))
    return Templates(hashes, number, own, list(templates.values()), [len(w) for w in words], names, variants)


def matches(number: np.ndarray, place: np.ndarray, wanted: Templates, share: float) -> list[tuple[int, int, float]]:
    """First word, template and share of the template's words for all blocks
    that match. The words come with their rising places in the text."""
    found = []
    for template, (words, size) in enumerate(zip(wanted.words, wanted.sizes, strict=True)):
        need, reach = int(np.ceil(share * len(words) - 1e-9)), int(np.ceil(size / share - 1e-9))
        rare, held, other = (np.isin(np.arange(len(wanted.hashes)), some)[number] for some in
                             (words[:len(words) - need + 1], words, np.setdiff1d(wanted.variants, words)))
        own, rare, other = np.flatnonzero(held), place[rare], place[other]
        start = place[own]
        end = np.searchsorted(start, start + reach)
        near = np.searchsorted(rare, start + reach) > np.searchsorted(rare, start)
        pure = np.searchsorted(other, start + size) == np.searchsorted(other, start)
        names, good = np.intersect1d(wanted.names, words), []
        for i in np.flatnonzero(near & pure & (end - np.arange(len(own)) >= need)):
            both = np.unique(number[own[i:end[i]]])
            if len(both) >= need and np.isin(names, both).all():
                good.append((int(start[i]), int(own[i]), len(both) / len(words)))
        after = -1
        for i, (first, _, _) in enumerate(good):
            if first >= after:
                rivals = itertools.takewhile(lambda g, stop=first + size: g[0] < stop, itertools.islice(good, i, None))
                best = max(rivals, key=lambda g: g[2])
                found.append((best[1], template, best[2]))
                after = best[0] + size
    return found


def scan(column: pa.Array, wanted: Templates, share: float = SHARE) -> list[pa.Array]:
    """Per text: words, phrase places with their labels, and matching blocks."""
    words, rows = Words(column, PUNCTUATION, lower=True), len(column)
    places: list[list[dict]] = [[] for _ in range(rows)]
    for phrase, label in zip(_hashes(list(PHRASES)), PHRASES.values(), strict=True):
        count = max(0, len(words.start) - len(phrase) + 1)
        same = np.ones(count, bool)
        for k, word in enumerate(phrase):
            same &= words.hashes[k:k + count] == word
        at = np.flatnonzero(same)
        for i in at[words.doc[at] == words.doc[at + len(phrase) - 1]]:
            places[words.doc[i]].append({"word": int(i - words.first[words.doc[i]]), "label": label})

    known = np.minimum(np.searchsorted(wanted.hashes, words.hashes), len(wanted.hashes) - 1)
    use = np.flatnonzero(wanted.hashes[known] == words.hashes)
    lines = np.concatenate([[0], np.cumsum(words.data == 10)])
    apart = int(np.ceil(max(wanted.sizes) / share)) + 1  # so that no block runs into the next document
    blocks: list[list[dict]] = [[] for _ in range(rows)]
    for at, template, held in matches(wanted.number[known[use]], use + words.doc[use] * apart, wanted, share):
        doc = words.doc[use[at]]
        line = lines[words.start[use[at]]] - lines[words.at[doc]]
        blocks[doc].append({"line": int(line), "label": wanted.labels[template], "share": held})
    kinds = [pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())])),
             pa.list_(pa.struct([("line", pa.int64()), ("label", pa.string()), ("share", pa.float64())]))]
    return [pa.array(words.counts), pa.array(places, kinds[0]), pa.array(blocks, kinds[1])]


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, share: float = SHARE,
                  text: str = "text") -> DataFrame:
    """``docs`` as the struct ``row`` with ``n_words``, ``places`` (start word
    and label of each phrase) and ``blocks`` (line, label and share of each match)."""
    wanted = order_templates(docs, templates or TEMPLATES, text)
    return annotate(docs, lambda column: scan(column, wanted, share),
                    "n_words long, places array<struct<word:long,label:string>>, "
                    "blocks array<struct<line:long,label:string,share:double>>", text)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named or declared in every document."""
    found = scan_licenses(read_documents(spark, data_dir).select("doc_id", "text"))

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "row.doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "blocks.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.share"), F.lit(0.0))).alias("score"),
        "blocks")
