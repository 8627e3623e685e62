"""Near-duplicate groups by shared shingles, against a comparison of all pairs.  All texts are made up."""

import random

import numpy as np

from txnlake.llm import similar_documents as similar


def _texts():
    r = random.Random(8)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one", "ONE", "one two", "One\ttwo ", "two one", "x " * 5000]
    for _ in range(12):
        base = r.choices(vocabulary, k=r.randint(4, 90))
        for _ in range(r.randint(1, 12)):
            copy = list(base)
            for _ in range(r.randint(0, max(1, len(copy) // 12))):
                copy[r.randrange(len(copy))] = r.choice(vocabulary)
            texts.append(" ".join(copy))
            base = copy if r.random() < 0.4 else base  # chains, whose ends are no longer similar
    return texts


def _brute_force(texts, shingle):
    def shingles(text):
        words = (text or "").encode().lower().split()
        n = min(shingle, len(words))
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_groups_equal_those_of_all_pairs(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, Digest string")
    for shingle, block_weight in ((5, similar.BLOCK_WEIGHT), (2, 1500)):  # groups that fit one block, and others
        found = similar.similar_documents(docs.coalesce(2), shingle, block_weight)
        assert {tuple(r) for r in found.collect()} == _brute_force(texts, shingle)


def test_missing_and_repeated_ids_and_an_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b c"), (5, "a b c"), (5, "d e f"), (None, "d e f"), (None, "g"), (None, "g"), (7, None), (7, None)]
    found = similar.similar_documents(spark.createDataFrame(rows, schema)).collect()
    groups = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found)
    assert groups == [(0, 1, 0), (0, 1, 0), (0, 1, 5), (0, 1, 5), (5, 1, 5), (5, 1, 5), (7, 0, 7), (7, 0, 7)]
    assert similar.similar_documents(spark.createDataFrame([], schema)).collect() == []


def test_signatures_estimate_similarity():
    r = np.random.default_rng(3)
    errors = []
    for _ in range(40):
        values = r.integers(0, 2**63, 900).astype(np.uint64)
        a, b = similar.signatures([np.sort(values[:700]), np.sort(values[200:])])
        errors.append((a == b).mean() - 500 / 900)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.04
    one = similar.signatures([values], 64)
    assert (one == np.minimum(*similar.signatures([values[:300], values[300:]], 64))).all()  # sets can be read in parts
