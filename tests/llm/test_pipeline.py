"""The whole corpus pipeline on a few made-up documents, and on none."""

from __future__ import annotations

import random

import corpus_pipeline

KINDS = "doc_id long, text string, lang string, source string, n_chars long"


def run(spark, folder, docs):
    passage = " ".join(f"question{i}" for i in range(30))
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in docs(passage)], KINDS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", passage), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_stages_drop_what_they_should(spark, tmp_path):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 9))) for _ in range(800)]
    prose = lambda n: ". ".join(" ".join(rng.choice(words) for _ in range(10)) for _ in range(n // 10)) + "."

    def docs(passage):
        clean = [(i, prose(200)) for i in range(40)]
        copies = [(100 + i, clean[0][1]) for i in range(20)] + [(200, clean[1][1].replace(". ", ".  ", 1) + " end")]
        return clean + copies + [(300, passage + " " + prose(60)), (400, "buy now"), (401, ""), (402, None)]

    got = run(spark, tmp_path, docs)
    ids = {r.doc_id for r in got.collect()}
    assert set(KINDS.replace(",", "").split()[::2]) <= set(got.columns)
    assert ids <= set(range(40)) and len(ids) >= 36


def test_no_documents(spark, tmp_path):
    assert run(spark, tmp_path, lambda passage: []).count() == 0
