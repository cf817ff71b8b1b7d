"""The quality filter against a plain recount, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from stationseries.llm import quality

GOOD = " ".join(f"word{i} and thing{i * 7 % 83}." for i in range(60))
TEXTS = [None, "", " \n\t ", "one", "a b c a b c", GOOD, GOOD, "the line\nthe line\n\nthe line", "x\x0by\fz  é  q",
         " ".join(f"W{i}###" for i in range(90)), "la la la la " * 40, " ".join(f"tok{i % 997}" for i in range(30_000))]


def recount(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "kept as it is") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_words string")


def test_measures_equal_a_recount(spark):
    got = quality.measure(table(spark, TEXTS)).select("row.doc_id", *quality.MEASURES[:5]).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: recount(t) for i, t in enumerate(TEXTS)}


def test_symbol_soup_goes_and_prose_stays_with_its_columns(spark):
    prose = [GOOD.replace("word", f"w{i}x") for i in range(40)]
    soup = [" ".join(f"v{i}x{k}###" for k in range(80)) for i in range(4)]
    docs = table(spark, [*prose, *soup, prose[0], None])
    kept = quality.keep_good(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [*range(40), 44]


def test_empty_table(spark):
    assert quality.keep_good(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_votes_of_a_corpus_outweigh_the_assumed_rates(spark):
    rng = random.Random(3)
    planted = {"symbols": (0.7, 0.03), "repeated_words": (0.6, 0.02), "repeated_lines": (0.5, 0.01), "marks": (0.8, 0.02),
               "capitals": (0.6, 0.04), "long_words": (0.5, 0.02), "short_words": (0.6, 0.03)}
    rows = []
    for i in range(20_000):
        good = i % 5 > 0
        rows.append((i, good, *[1 if rng.random() < 0.2 else 0 if rng.random() < rates[good] else 2 for rates in planted.values()]))
    table = spark.createDataFrame(rows, ["doc_id", "good", *planted])
    # The made-up votes stand for the measures from which they would come.
    model = quality.learn(table.select(*planted), votes=list(planted))
    assert abs(model.prior - 0.8) < 0.02
    for rule, (bad, good) in planted.items():
        assert abs(model.rates[rule][0] - bad) < 0.04 and abs(model.rates[rule][1] - good) < 0.01, rule
    right = table.withColumn("p", model.posterior()).filter("(p >= 0.5) = good").count()
    assert right > 0.98 * len(rows)
