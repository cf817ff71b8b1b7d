"""The license scan against plain set arithmetic, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
import textwrap

from stationseries.llm import licenses


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text):
    """Line and label of the best of overlapping blocks, by plain sets."""
    own = [(w, n) for n, line in enumerate(text.split("\n")) for w in words(line)]
    found = []
    for template, label in licenses.TEMPLATES.items():
        wanted, size = set(words(template)), len(words(template))
        names, others = wanted & set(licenses.NAMES.split()), set(licenses.VARIANTS.split()) - wanted
        shares = {}
        for k, (word, _) in enumerate(own):
            both = wanted & {w for w, _ in own[k:k + math.ceil(size / 0.8 - 1e-9)]}
            if (word in wanted and len(both) >= 0.8 * len(wanted) - 1e-9 and names <= both
                    and not others & {w for w, _ in own[k:k + size]}):
                shares[k] = len(both)
        while shares:
            first = min(shares)
            best = max((k for k in shares if k < first + size), key=lambda k: (shares[k], -k))
            found.append((own[best][1], label))
            shares = {k: n for k, n in shares.items() if k >= best + size}
    return sorted(found)


def test_wrapped_texts_and_close_names(spark):
    mit, bsd = (next(t for t, label in licenses.TEMPLATES.items() if label == name) for name in ("mit-text", "bsd"))
    cases = [("x\n * " + "\n * ".join(textwrap.wrap(mit, 70)), [(1, "mit-text")]),
             ("\n# ".join(textwrap.wrap(bsd, 60)), [(0, "bsd")]),
             ("Licensed under CC BY-NC 4.0.", [(0, "cc-by-nc")]), ("Licensed under CC BY-SA 4.0.", [(0, "cc-by-sa")]),
             ("Licensed under CC BY 4.0.\nLicensed under CC BY 4.0.", [(0, "cc-by-4.0"), (1, "cc-by-4.0")]),
             ("Released under the BSD License.", [])]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    for r in licenses.scan_licenses(docs).select("row.doc_id", "blocks").collect():
        assert [(b.line, b.label) for b in r.blocks] == cases[r.doc_id][1]


def test_scan_equals_brute_force(spark):
    rng = random.Random(3)
    templates = list(licenses.TEMPLATES)
    lines = []
    for _ in range(300):
        line = rng.choice(templates).split()
        line = [w for w in line if rng.random() > rng.choice([0, 0.1, 0.3])] + ["of", "the", "zebra"][:rng.randrange(4)]
        rng.shuffle(line)
        lines.append(" ".join(line))
    docs = ["\n".join(rng.sample(lines, rng.randrange(1, 9))) for _ in range(60)]
    docs += [None, "", "\n\n", "the MIT\nlicense. Apache License apache license", "cc-by", "cc", "by", "mit", "license",
             "é " * 5000 + "gnu general public license"]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id long, text string, blocks string")
    got = {r.doc_id: r for r in licenses.scan_licenses(table).select("row.doc_id", "n_words", "places", "blocks").collect()}
    for i, text in enumerate(docs):
        own = words(text)
        places = sorted((k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(own))
                        if own[k:k + len(phrase.split())] == phrase.split())
        blocks = brute_force(text or "")
        assert got[i].n_words == len(own)
        assert sorted((p.word, p.label) for p in got[i].places) == places
        assert sorted((b.line, b.label) for b in got[i].blocks) == blocks
    assert licenses.scan_licenses(table.limit(0)).count() == 0
