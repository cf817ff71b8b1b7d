"""Token alignment against a direct recount, token by token."""

import os
from collections import Counter, defaultdict

from stationseries.llm import alignment

# Made-up and odd texts.
TEXTS = ["Hello tokenizers, hello world!", "", None, "  two  spaces\n\n\tand tabs ", "ünïcode Ω 漢字かな 🙂🙂", "a", "a",
         "<|endoftext|> <s> </s> <unk> <0x41>", "▁under▁", "aaaaaaa" * 60, "1234567890" * 30, "\x00\x01 ctrl",
         "Hello tokenizers, hello world!", "the the the of the", "é combining", "﻿mark", "नमस्ते दुनिया" * 9, " "]


def recount(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    other = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letter = {c: i for c, i in alignment.byte_letters().items()}
    assert decoders.ByteLevel().decode(["ĠHa"]) == bytes(letter[c] for c in "ĠHa").decode()
    rows, held = [], []
    for text in texts:
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = other.encode(text) if text else []
        a_bytes = [bytes(letter[c] for c in one.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, other.id_to_piece(i)) for i in b)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        groups, i, j, left, right = [], 0, 0, 0, 0
        while i < len(a):
            own, its = [a[i]], []
            left += len(a_bytes[i])
            i += 1
            while left != right:
                if right < left:
                    right += len(b_bytes[j])
                    its.append(b[j])
                    j += 1
                else:
                    left += len(a_bytes[i])
                    own.append(a[i])
                    i += 1
            groups.append((own, its))
        pairs = [(x, y) for own, its in groups for x in own for y in its]
        held.append(pairs)
        rows.append((len(a), len(b), groups))
    count = Counter(pair for pairs in held for pair in set(pairs))
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    return [(n_a, n_b, len(groups), len(pairs), sum(count[p] == best[p[0]] for p in pairs), sum(count[p] for p in pairs),
             ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups))
            for (n_a, n_b, groups), pairs in zip(rows, held)]


def check(spark, texts):
    table = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    found = alignment.align_documents(table.repartition(3)).collect()
    assert len(found) == len(texts)
    wanted = recount(texts)
    for row in found:
        assert tuple(row)[1:] == wanted[row.doc_id], texts[row.doc_id]


def test_odd_texts(spark):
    check(spark, TEXTS)


def test_documents_in_several_parts(spark, sf001, monkeypatch):
    monkeypatch.setattr(alignment, "PART", 500)
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").limit(60).collect()]
    check(spark, texts)


def test_wide_groups():
    import numpy as np

    ids = [np.array([1, 1, 2] * 20), np.array([5, 6] * 15)]
    groups = [np.zeros(60, np.int64), np.zeros(30, np.int64)]
    _, one, other, n = alignment.links(ids, groups, 1)
    assert sorted(zip(one.tolist(), other.tolist(), n.tolist())) == [(1, 5, 600), (1, 6, 600), (2, 5, 300), (2, 6, 300)]


def test_empty_table(spark):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
