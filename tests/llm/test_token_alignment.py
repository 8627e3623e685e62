"""Alignment of two tokenizers against one that goes through the texts byte by byte.  All texts are made up."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from txnlake.llm import token_alignment

SPACES = [" ", " ", " ", "  ", "\n", "\t", " \n ", "\r\n", "  ", "\n\n  ", "　", "\x1c "]
PARTS = ["the", "Zahlung", "don't", "x<|endoftext|>y", "<s>", "<0x41>", "été", "你好", "\U0001f600", "12345", "...", "{\r", "ﬁn", "\x00", "á"]


def _texts():
    r = random.Random(12)
    texts = [None, "", " ", "  ", "\n", "a", " a", "a ", "with ▁ sign", "the the the", "long" * 3000]
    for _ in range(150):
        texts.append("".join(r.choice(PARTS) + r.choice(SPACES) for _ in range(r.randint(1, 40))))
        texts.append(" ".join(r.choices(PARTS, k=30)))
    return texts


def _brute_force(texts, files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    letters = {c: i for i, c in token_alignment._byte_level().items()}
    assert decoders.ByteLevel().decode([letters[i] for i in " é\n".encode()]) == " é\n"
    byte = {c: i for i, c in letters.items()}
    found, docs = [], Counter()
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        ids_b = b.encode(text or "")
        data_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a]
        data_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(data_a) == b"".join(data_b) == (" " + text).encode():
            found.append(None)
            continue
        at_a = [i for i, data in enumerate(data_a) for _ in data]
        at_b = [i for i, data in enumerate(data_b) for _ in data]
        links = sorted(set(zip(at_a, at_b)))
        groups, left, right = [], [], []
        for at, (i, j) in enumerate(zip(at_a, at_b)):
            end = at + 1 == len(at_a)
            if end or at_a[at + 1] != i:
                left.append(str(ids_a[i]))
            if end or at_b[at + 1] != j:
                right.append(str(ids_b[j]))
            if end or at_a[at + 1] != i and at_b[at + 1] != j:
                groups.append(",".join(left) + "|" + ",".join(right))
                left, right = [], []
        pairs = [(ids_a[i], ids_b[j]) for i, j in links]
        docs.update(set(pairs))
        found.append((len(ids_a), len(ids_b), len(groups), pairs, sha256(";".join(groups).encode()).hexdigest()))
    best = defaultdict(int)
    for (i, _), n in docs.items():
        best[i] = max(best[i], n)
    rows = [
        (0, 0, 0, 0, 0, 0, "") if f is None
        else (*f[:3], len(f[3]), sum(docs[p] == best[p[0]] for p in f[3]), sum(docs[p] for p in f[3]), f[4])
        for f in found
    ]
    return rows, docs


@pytest.fixture
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_alignment_equals_one_by_bytes(spark, files, monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED_WORDS", 200)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, Pairs string")
    found, pairs = token_alignment.align_tokens(docs.repartition(3), *files)
    rows, counts = _brute_force(texts, files)
    assert sorted(tuple(r) for r in found.collect()) == [(i, *r) for i, r in enumerate(rows)]
    assert {(r.a, r.b): r.docs for r in pairs.collect()} == counts


def test_missing_ids_and_an_empty_table(spark, files):
    schema = "doc_id long, text string"
    rows = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (4, None)], schema)
    found = token_alignment.align_tokens(rows, *files)[0].collect()
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in found) == [(0, 2, 6), (3, 2, 6), (3, 2, 6), (4, 0, 0)]
    assert token_alignment.align_tokens(spark.createDataFrame([], schema), *files)[0].collect() == []
