"""Corpus operators on documents, against brute-force versions.  All texts, tokens and credentials here are
made up for the tests."""

import base64
import gzip
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnlake.llm import components, decontamination, language_id, near_duplicates, packing, repeated_text, secret_scan

DOCS = "doc_id long, text string, Secrets string, length string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(4)
    words = ["alpha", "beta,", "Gamma", "delta.", "Épsilon", "zeta", "eta"]
    passage = " ".join(r.choices(words, k=45))
    texts = [None, "", " \t\n", "one two", passage, passage, passage + " changed", "x " * 300, "$$$ 12 %%%"]
    texts += [" ".join(r.choices(words, k=r.randint(1, 60))) + "\n" + passage[: r.randint(0, 200)] for _ in range(40)]
    texts.append(" ".join(r.choices(words, k=9000)))
    return spark.createDataFrame([(i, t, "s", "l", 0) for i, t in enumerate(texts)], DOCS).repartition(3)


def _fewest(sizes, capacity):
    best = [len(sizes)]

    def go(at, bins):
        if len(bins) >= best[0]:
            return
        if at == len(sizes):
            best[0] = len(bins)
            return
        for k in {b: i for i, b in enumerate(bins)}.values():
            if bins[k] + sizes[at] <= capacity:
                bins[k] += sizes[at]
                go(at + 1, bins)
                bins[k] -= sizes[at]
        go(at + 1, [*bins, sizes[at]])

    go(0, [])
    return best[0]


def test_fixed_sets_never_cost_a_sequence():
    for seed in range(400):
        r = random.Random(seed)
        capacity = r.choice([10, 20, 30])
        sizes = sorted((r.randint(1, capacity) for _ in range(r.randint(1, 8))), reverse=True)
        plan, left = packing._Plan(capacity), dict(Counter(sizes))
        packing._reduce(left, plan)
        rest = sorted((s for s, n in left.items() for _ in range(n)), reverse=True)
        assert plan.sequences + (_fewest(rest, capacity) if rest else 0) == _fewest(sizes, capacity)


def test_word_ids_equal_the_tokenizers_own():
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(packing.tokenizer_path())
    r, texts = random.Random(6), ["toplam Σ ve İzmir", "İ\u0323 İ", "ﬁ יִ क़", "ΑΣ ΑΣ, <|endoftext|> x<|y"]
    odd = "aZ é\u0301\u0323\u0307İıΣσςßǅﬁ\ufb1d\u0958\u212b\u1e9e'’.,!<|>_-09\n\t\r\x0b\x1c\x85\u3000中😀\u200d"
    for _ in range(3000):
        texts.append("".join(r.choice(odd) if r.random() < 0.7 else chr(r.choice([r.randrange(0x20, 0xD800), r.randrange(0xE000, 0x20000)])) for _ in range(r.randint(1, 25))))
    encoder = packing.WordEncoder(own.to_str())
    for at in range(0, len(texts), 500):
        some = texts[at : at + 500]
        wanted = [e.ids for e in own.encode_batch(some, add_special_tokens=False)]
        wrong = [t for t, ids, data in zip(some, wanted, encoder.encode(some)) if np.frombuffer(data, "<u4").tolist() != ids]
        assert not wrong, ascii(wrong[:5])


def test_packing_keeps_every_token_once(spark, docs):
    from tokenizers import Tokenizer

    file = packing.tokenizer_path()
    rows = packing.pack(packing.tokenize(docs, file, capacity=64).cache(), capacity=64).collect()
    by_sequence, by_doc = {}, {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_doc.setdefault(r.doc_id, []).append((r.piece, r.start, r.ids))
        assert len(r.ids) == r.length
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    own = Tokenizer.from_file(file)
    for d in docs.collect():
        ids = [i for _, _, some in sorted(by_doc[d.doc_id]) for i in some]
        assert ids == [*own.encode(d.text or "", add_special_tokens=False).ids, 1]
    assert packing.pack(packing.tokenize(docs.limit(0), file)).count() == 0


def test_secrets_are_found_through_layers():
    secret = "password = hunter2hunter2"
    hidden = base64.b64encode(secret.encode()).decode()
    twice = base64.b64encode(gzip.compress(f"see {hidden} ok".encode(), mtime=0)).decode()
    quoted = "".join(f"%{b:02X}" for b in b"token") + "%3Dabcdefgh99"
    escaped = "".join(f"\\u{ord(c):04x}" for c in "AKIA") + "ABCDEFGHIJKL"
    assert [s[:3] for s in secret_scan.find_secrets("é " + secret)] == [("assign", 2, 27)]
    for text, kind in ((hidden, "assign"), (twice, "assign"), (quoted, "assign"), (escaped, "access")):
        found = secret_scan.find_secrets("é " + text + " end")
        assert [(s[0], s[3] > 0) for s in found] == [(kind, True)]
        assert 2 <= found[0][1] < found[0][2] <= 2 + len(text)
    both = secret_scan.find_secrets(f"{hidden} and {hidden}")  # each copy is found
    assert len(both) == 2 and both[0][2] <= len(hidden) < both[1][1]
    deep = secret.encode()
    for _ in range(20):
        deep = zlib.compress(deep)
    assert [s[0] for s in secret_scan.find_secrets(base64.b64encode(deep).decode())] == ["assign"]
    assert secret_scan.find_secrets("token=secret: abcdefgh99") == []  # the short match uses up the text
    assert secret_scan.find_secrets(base64.b64encode(zlib.compress(b"plain words only")).decode()) == []


def test_encoded_secrets_inside_longer_runs(monkeypatch):
    secret = "password = hunter2hunter2"
    hidden = base64.b64encode(secret.encode()).decode().rstrip("=")
    for text in (f"example/{hidden}", f"key-{hidden}", f"a/b/{hidden}/next", f"xy{hidden}", f"id_{hidden}"):
        ((kind, a, b, level),) = secret_scan.find_secrets(text)
        assert (kind, level) == ("assign", 1) and text.index(hidden) == a and b >= a + len(hidden)
    noise = random.Random(1).randbytes(300).hex(" ").encode()
    for data in (b"x" * 50 + secret.encode() + b" and more" * 9, gzip.compress(noise + secret.encode())):
        wrapped = base64.encodebytes(data).decode()
        assert "\n" in wrapped[:-1]
        assert [s[0] for s in secret_scan.find_secrets(f"Data:\n{wrapped}\nEnd of data")] == ["assign"]
    listed = base64.b64encode(b"password=abcdefgh1234567").decode()
    assert len(secret_scan.find_secrets(f"{listed}\n{listed}\nNext line")) == 2
    assert secret_scan.find_secrets(f"{listed}\nNext line")[0][2] == len(listed)
    monkeypatch.setattr(secret_scan, "LARGEST_LAYER", 1000)
    monkeypatch.setattr(secret_scan, "SHARED", 100)
    for layers in (1, 2, 3):
        large = b"plain words " * 200_000 + secret.encode() + b" plain words" * 1000
        for _ in range(layers):
            large = zlib.compress(large)
        assert [s[0] for s in secret_scan.find_secrets(base64.b64encode(large).decode())] == ["assign"]


def test_deeply_nested_escapes():
    # Made-up credentials under thousands of escapes.
    for nested in ("%" + "25" * 4000 + "70assword=abcdefgh1", "%7" + "%3" * 4000 + "%30assword=abcdefgh1",
                   "\\x5c" + "x5c" * 4000 + "u0070assword=abcdefgh1"):
        text = f"é {nested} end"
        found = [s for s in secret_scan.find_secrets(text) if s[0] == "assign"]
        assert [(a, b) for _, a, b, _ in found] == [(2, len(text) - 4)]
    accent = "caf%" + "25" * 50 + "C3%" + "25" * 50 + "A9 token=abcdefgh12"
    assert [s[0] for s in secret_scan.find_secrets(accent) if s[0] != "hex"] == ["assign"]


def test_encoded_blocks_across_pieces_of_a_large_layer(monkeypatch):
    monkeypatch.setattr(secret_scan, "LARGEST_LAYER", 1000)
    monkeypatch.setattr(secret_scan, "SHARED", 100)
    noise = random.Random(3).randbytes(900)
    block = base64.b64encode(gzip.compress(noise + b" password = hunter2hunter2 " + noise))  # made up
    for before in range(0, 2000, 190):
        layer = b"some words. " * 200 + b"." * before + b" " + block + b" more words." * 200
        assert "assign" in [s[0] for s in secret_scan.find_secrets(base64.b64encode(zlib.compress(layer)).decode())]


def test_redaction_leaves_clean_texts_alone(spark):
    rows = [(1, "clean", 5), (2, None, None), (3, "a token=abcdefgh12 b", 20), (3, "", 0)]
    done = secret_scan.redact(spark.createDataFrame(rows, "doc_id long, text string, n_chars long"))
    assert done.collect() == [(1, "clean", 5), (2, None, None), (3, "a [REDACTED] b", 14), (3, "", 0)]


def test_repeated_windows_are_removed(spark, docs):
    got = {r.doc_id: (r.n_words, r.kept_text) for r in repeated_text.remove_repeats(docs).collect()}
    seen, removed = set(), 0
    for d in docs.orderBy("doc_id").collect():
        words = (d.text or "").split()
        stays = [True] * len(words)
        for a in range(len(words) - 19):
            window = tuple(words[a : a + 20])
            if window in seen:
                stays[a : a + 20] = [False] * 20
            seen.add(window)
        removed += stays.count(False)
        assert got[d.doc_id] == (len(words), " ".join(w for w, s in zip(words, stays) if s))
    assert removed > 100
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def test_rows_delivered_twice_keep_their_text(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(5, text), (5, text), (7, text), (5, "a b c " + text)]
    for parts in (1, 4):
        docs = spark.createDataFrame(rows[:3], "doc_id long, text string").repartition(parts)
        got = sorted((r.doc_id, r.n_removed) for r in repeated_text.remove_repeats(docs).collect())
        assert got == [(5, 0), (5, 0), (7, 50)]
    found = []
    for some in (rows, rows[::-1]):  # the order of the rows does not matter
        docs = spark.createDataFrame(some, "doc_id long, text string").coalesce(1)
        found.append(sorted(tuple(r) for r in repeated_text.remove_repeats(docs).collect()))
    assert found[0] == found[1]


def test_fuzzy_keys_meet_within_two_bits():
    r = np.random.default_rng(0)
    a = r.integers(-(2**63), 2**63 - 1, 4000, dtype=np.int64)
    flips = [np.int64(1) << r.integers(0, 63, len(a)) for _ in range(2)]
    for b in (a, a ^ flips[0], a ^ flips[0] ^ flips[1]):
        keys = zip(near_duplicates.fuzzy_keys(a).tolist(), near_duplicates.fuzzy_keys(b).tolist())
        assert all(set(x) & set(y) for x, y in keys)


@pytest.mark.parametrize("direct", [512, 2])  # the second sends crowded keys the other way
def test_near_duplicate_groups(spark, docs, monkeypatch, direct):
    monkeypatch.setattr(near_duplicates, "DIRECT", direct)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    marks = {i: r.fingerprint & (2**64 - 1) for i, r in got.items()}
    groups = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            for j in marks:
                if (marks[i] ^ marks[j]).bit_count() <= 2 and groups[j] < groups[i]:
                    groups[i], changed = groups[j], True
    assert groups == {i: r.component_id for i, r in got.items()}
    assert {r.doc_id for r in near_duplicates.keep_first(docs).collect()} == set(groups.values())
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "a b c d"), (3, "other words stand here")]
    rows += [(None, "no row has an id")] * 50
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted(near_duplicates.keep_first(docs).collect(), key=lambda r: r.text)
    assert kept == [(1, "a b c d"), (None, "no row has an id"), (3, "other words stand here")]


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, None), (300, 300)]
    found = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    names = {r.vertex: r.component for r in found}
    assert len(names) == len(found) == 41 + 30 + 1
    assert len({names[i] for i in range(41)}) == 1 and len(set(names.values())) == 3


def test_benchmark_windows(spark, docs, monkeypatch):
    passage = docs.where("doc_id = 4").first().text
    items = [(1, passage), (2, "ONE two"), (2, None), (3, ""), (4, "beta gamma"), (None, passage[:120])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for i, text in items:
        words = [w.decode() for w in decontamination.normal_words(text or "")]
        n = min(13, len(words))
        for a in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[a : a + n]), set()).add(i)
    for limit in (200_000, 30):  # the second needs several automata
        monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", limit)
        got = {r.doc_id: r for r in decontamination.find_overlap(docs, bench).collect()}
        for d in docs.collect():
            words = [w.decode() for w in decontamination.normal_words(d.text or "")]
            hit, owners = set(), set()
            for n in {len(w) for w in windows}:
                for a in range(len(words) - n + 1):
                    if (found := windows.get(tuple(words[a : a + n]))) is not None:
                        hit |= set(range(a, a + n))
                        owners |= found
            r = got[d.doc_id]
            assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(owners - {None}))
            assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_benchmark_passages_are_dropped_or_cut(spark):
    item = " ".join(f"Item{i}," for i in range(20))
    filler = " ".join(f"w{i}" for i in range(500))
    long_text = f"é {filler} {item} {filler}"
    rows = [(1, item, 7, 1), (2, long_text, 7, len(long_text)), (3, "clean", 7, 5), (4, None, 7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words long, n_chars long")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")

    def left(**limits):
        return sorted(tuple(r) for r in decontamination.decontaminate(docs, bench, **limits).collect())

    assert left() == rows[1:] == left(longest=20)  # a column that is named like an added one keeps its values
    rest = f"é {filler} , {filler}"
    assert left(longest=19) == [(2, rest, 7, len(rest)), *rows[2:]]


def test_network_gradients_and_languages(spark):
    network = language_id.Network.fresh(["a", "b", "c"], units=4)
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    codes, own = language_id.byte_codes([b"ab", b"xyzz", b"q"]), np.array([0, 2, 1])
    _, grads = network.gradients(codes, own)
    for name, grad in grads.items():
        at, step = np.unravel_index(np.abs(grad).argmax(), grad.shape), 1e-4
        network.weights[name][at] += step
        above, _ = network.gradients(codes, own)
        network.weights[name][at] -= 2 * step
        below, _ = network.gradients(codes, own)
        network.weights[name][at] += step
        assert grad[at] == pytest.approx((above - below) / (2 * step), rel=1e-2)


@pytest.fixture
def sample(monkeypatch):
    """The texts and languages that the network was last trained on."""
    taken = []
    monkeypatch.setattr(language_id, "train", lambda texts, languages: taken.extend(zip(texts, languages)))
    return taken


def test_rare_languages_are_sampled(spark, sample):
    lang = F.when(F.col("id") % 1000 == 0, "rare").otherwise("common")
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), lang.alias("lang"))
    language_id.learn(docs, 30)
    count = Counter(own for _, own in sample)
    assert count["rare"] == 20 and 10 <= count["common"] <= 60


def test_rows_without_id_do_not_fill_the_sample(spark, sample):
    own_id = F.when(F.col("id") % 3 == 0, F.col("id"))  # NULL for two thirds
    text = F.concat(F.lit("text "), F.greatest("id", F.lit(10000)))  # half of the rows have one text
    docs = spark.range(20000).select(own_id.alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"))
    language_id.learn(docs, 30)
    assert len(sample) == 30


def test_long_texts_are_sampled_in_part(spark, sample):
    long_text = "".join(chr(0x4E00 + i % 5000) for i in range(150_000))
    docs = spark.createDataFrame([(1, "short text", "en"), (2, long_text, "zh")], "doc_id long, text string, lang string")
    language_id.learn(docs)
    (short, _), (piece, own) = sample
    assert short == "short text" and own == "zh" and len(piece) == 20_000 and piece in long_text


def test_languages_without_spaces_are_learned():
    # In either language every text begins alike; only what follows tells them apart.
    texts = {"a": "同同同同同同" + "天地玄黃" * 40, "b": "同同同同同同" + "かなもじ" * 40}
    network = language_id.train([*texts.values()], [*texts], steps=150)
    chance = language_id.classify(network, [*texts.values()])
    assert chance[0, 0] > 0.8 and chance[1, 1] > 0.8


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    network = language_id.learn(docs.where(~language_id.held_out()), 400)
    found = language_id.identify(docs.where(language_id.held_out()), network)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %%")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language_id.identify(odd, network).collect()} == {("und", 0.0)}
    assert language_id.learn(docs.limit(0)) is None
