"""Phrases by language, against counts of all phrases in memory.  All texts are made up."""

import random
import re
from collections import Counter

from txnlake.llm import phrases


def _brute_force(rows, least, longest, first):
    counts, totals = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    result = set()
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {}
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(a, inside.get(p[i : i + k], 0))
        found = []
        for p, a in candidates.items():
            if inside.get(p, 0) < a:
                cuts = [(1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:first], 1):
            result.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return result


def test_phrases_equal_counts_in_memory(spark):
    r = random.Random(21)
    words = ["Of", "the", "and", "Éa", "é", "x\x1cy", "rare", "(a", "b)", "—"]
    rows = [(None, "en"), ("", "de"), ("the the the the the the the", None), ("of the\tand, of the and. of\x0bthe", "en")]
    for _ in range(120):
        text = "".join(r.choice(words[: r.randint(2, 10)]) + r.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "? "]) for _ in range(60))
        rows.append((text, r.choice(["en", "en", "de", None])))
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, Words int").repartition(3)
    for least, first, budget in ((12, 2000, phrases.TASK_BUDGET), (5, 40, 60)):
        found = phrases.collocations(docs, least, first=first, budget=budget).collect()
        assert len(found) > 20
        assert {tuple(x) for x in found} == _brute_force(rows, least, 5, first)


def test_tables_without_phrases(spark):
    schema = "text string, lang string"
    assert phrases.collocations(spark.createDataFrame([], schema)).collect() == []
    assert phrases.collocations(spark.createDataFrame([("a b", "en"), (None, None)], schema)).collect() == []


def test_rare_pairs_are_not_sent_with_their_words(spark):
    docs = spark.createDataFrame([("a b. c", "en")] * 5 + [("b c", "en"), ("c a", "de")], "text string, lang string")
    every_word = phrases.np.full(1 << (phrases.FILTER_BITS - 5), 0xFFFFFFFF, dtype=phrases.np.uint32)
    likely = phrases._bit_table(phrases._likely_pairs(docs, every_word, 5))
    sent = phrases._pairs(docs, every_word, likely).groupBy("lang", "words").sum("n").collect()
    assert [(row[0], row[2]) for row in sent] == [("en", 5)]
