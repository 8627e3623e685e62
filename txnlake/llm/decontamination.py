"""Find benchmark items inside training documents, and drop documents that hold too much of them.

The normalised benchmark is turned into one generalised suffix automaton over words: a graph that spells
exactly the word sequences occurring in any item.  A document is then read once, word by word, while the
automaton tracks the longest sequence ending there that some item also contains.  Where it reaches the
window length, the window is a hit, and the automaton's state names the items it belongs to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.common import read_table, save_table, slices, without

WINDOW = 13
# A document is contaminated if at least this share of its words, as 1 / 20, lies in benchmark windows.
COVERAGE_PARTS = 20
# Benchmark words one automaton holds (some 200 MB of memory); more items take further passes.
AUTOMATON_WORDS = 200_000

# Lower-cases A-Z, keeps 0-9, a-z and everything beyond ASCII, and turns the rest into spaces.
_NORMAL = bytes(
    b | 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


_WORD = re.compile(rb"[^ ]+")  # in normalised text


def normal_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMAL).split()


class ItemAutomaton:
    """Suffix automaton of several word sequences that knows which of them each state occurs in."""

    def __init__(self, items: list[list[bytes]], window: int = WINDOW):
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.items: list[set[int]] = [set() for _ in self.step]
        # Items shorter than a window count as one window; for the state that spells them, by their length.
        self.short: dict[int, dict[int, set[int]]] = {}
        for number, words in enumerate(items):
            state = 0
            for word in words:
                state = above = self.step[state][word]
                while above > 0 and number not in self.items[above]:
                    self.items[above].add(number)
                    above = self.link[above]
            if 0 < len(words) < window:
                while self.length[self.link[state]] >= len(words):
                    state = self.link[state]
                self.short.setdefault(state, {}).setdefault(len(words), set()).add(number)
        self._short_above: dict[int, list[tuple[int, set[int]]]] = {}
        self.has_short = bool(self.short)

    def _state(self, length: int, step: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, parent: int, word: bytes, target: int) -> int:
        """Give the sequences of ``target`` that end a ``parent`` sequence plus ``word`` their own state."""
        if self.length[target] == self.length[parent] + 1:
            return target
        copy = self._state(self.length[parent] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = copy
        while parent >= 0 and self.step[parent].get(word) == target:
            self.step[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.step[last]:
            return self._split(last, word, self.step[last][word])
        new, parent = self._state(self.length[last] + 1, {}, 0), last
        while parent >= 0 and word not in self.step[parent]:
            self.step[parent][word] = new
            parent = self.link[parent]
        if parent >= 0:
            self.link[new] = self._split(parent, word, self.step[parent][word])
        return new

    def _shorts(self, state: int) -> list[tuple[int, set[int]]]:
        """Whole short items among the suffixes of a state's sequences: (length, items)."""
        known = self._short_above.get(state)
        if known is None:
            known, above = [], state
            while above > 0:
                known += self.short.get(above, {}).items()
                above = self.link[above]
            self._short_above[state] = known
        return known

    def read(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Word spans of ``words`` covered by windows, merged where they touch, and the items hit."""
        step, link, length, window = self.step, self.link, self.length, self.window
        state = matched = 0
        spans: list[tuple[int, int]] = []
        items: set[int] = set()

        def hit(start: int, end: int) -> None:
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))

        for end, word in enumerate(words, 1):
            following = step[state].get(word)
            while following is None and state:
                state = link[state]
                matched = length[state]
                following = step[state].get(word)
            if following is None:
                continue
            state = following
            matched += 1
            if matched >= window:
                at = state
                while length[link[at]] >= window:
                    at = link[at]
                items |= self.items[at]
                hit(end - window, end)
            if self.has_short:
                for n, owners in self._shorts(state):
                    if n <= matched:
                        items |= owners
                        hit(end - n, end)
        return spans, items


@lru_cache(maxsize=2)
def _automaton(texts: tuple[str, ...], window: int) -> ItemAutomaton:
    return ItemAutomaton([normal_words(t) for t in texts], window)


def _hits(text: Column, ids: list, texts: list[str], id_type: str, window: int) -> Column:
    """Hits of one block of benchmark items in a text column."""
    block = tuple(texts)

    @F.arrow_udf(f"struct<n_words: long, spans: array<struct<start: int, end: int>>, items: array<{id_type}>>")
    def found(values: pa.Array) -> pa.Array:
        automaton, rows = _automaton(block, window), []
        for _, some in slices(values):
            for value in some:
                words = normal_words(value)
                spans, items = automaton.read(words)
                owners = sorted({ids[i] for i in items if ids[i] is not None})
                rows.append((len(words), spans, owners))
        at = [np.cumsum([0, *[len(r[k]) for r in rows]]).astype(np.int32) for k in (1, 2)]
        ends = np.array([s for r in rows for s in r[1]], dtype=np.int32).reshape(-1, 2)
        spans = pa.StructArray.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["start", "end"])
        owners = pa.array([i for r in rows for i in r[2]], pa.int64() if id_type == "bigint" else None)
        return pa.StructArray.from_arrays(
            [
                pa.array([r[0] for r in rows], pa.int64()),
                pa.ListArray.from_arrays(pa.array(at[0]), spans),
                pa.ListArray.from_arrays(pa.array(at[1]), owners),
            ],
            ["n_words", "spans", "items"],
        )

    return found(text)


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """The benchmark's items in blocks that one automaton can hold."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        words = len(normal_words(row.text))
        if texts and size + words > AUTOMATON_WORDS:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row.item_id)
        texts.append(row.text)
        size += words
    yield ids, texts


def find_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the benchmark windows found in each text.

    Adds ``n_words``, ``n_hit`` (words inside any window of ``window`` consecutive item words), ``spans`` (where
    those lie: first word and end), ``items`` (sorted ids of the items hit) and ``contaminated`` (at least a
    twentieth of the words hit).  Items
    shorter than a window must occur whole; NULL texts and items have no words.  Columns with these
    names are replaced; every row is judged alone.  The benchmark passes through the driver in blocks of
    bounded size, and each block reads the documents once."""
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    marked = without(docs, "n_words", "n_hit", "spans", "items", "contaminated", "_found", "_hit")
    plain, first = marked.columns, True
    for ids, texts in _blocks(benchmark):
        new = marked.withColumn("_found", _hits(F.col("text"), ids, texts, id_type, window))
        if first:
            marked = new.withColumn("_hit", F.col("_found"))
        else:
            joined = F.struct(
                F.col("_found.n_words").alias("n_words"),
                F.concat("_hit.spans", "_found.spans").alias("spans"),
                F.array_union("_hit.items", "_found.items").alias("items"),
            )
            marked = save_table(new.withColumn("_hit", joined).drop("_found"), "decontamination")
        first = False
    # Blocks may overlap in a text: count each word once, walking the spans in order.
    state = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    covered = F.aggregate(
        F.array_sort("_hit.spans"),
        state,
        lambda s, x: F.struct(
            (s.n + F.greatest(F.lit(0), x.end - F.greatest(s.upto, x.start))).alias("n"),
            F.greatest(s.upto, x.end).alias("upto"),
        ),
        lambda s: s.n.cast("long"),
    )
    counted = marked.select(
        *[F.col(f"`{c}`") for c in plain],
        F.col("_hit.n_words").alias("n_words"),
        covered.alias("n_hit"),
        F.array_sort("_hit.spans").alias("spans"),
        F.array_sort("_hit.items").alias("items"),
    )
    share = F.col("n_hit") * COVERAGE_PARTS >= F.col("n_words")
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & share)


def cut_words(text: str, spans: list[tuple[int, int]], longest: int) -> str:
    """``text`` without the runs of more than ``longest`` words that ``spans`` (sorted) cover."""
    runs: list[list[int]] = []
    for start, end in spans:
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    runs = [r for r in runs if r[1] - r[0] > longest]
    if not runs:
        return text
    data = text.encode()
    places = [m.span() for m in _WORD.finditer(data.translate(_NORMAL))]
    kept, at = [], 0
    for start, end in runs:
        kept.append(data[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, longest: int | None = None) -> DataFrame:
    """``docs`` without its contaminated rows.

    All others stay exactly as they are, unless ``longest`` is given: then benchmark passages of more than that
    many words are cut out of their ``text``, and ``n_chars`` follows if there is one."""
    # The other columns travel in one, so that none clashes with those that are added.
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    own = docs.select("text", F.struct(F.lit(True).alias("_any"), *others).alias("_row"))
    kept = find_overlap(own, benchmark, window).where(~F.col("contaminated"))
    columns = {c: F.col("text") if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns}
    if longest is not None:

        @F.arrow_udf("string")
        def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
            done = []
            for text, some in zip(texts, spans):
                places = [(s["start"], s["end"]) for s in some.as_py()]
                done.append(cut_words(text.as_py(), places, longest) if places else text.as_py())
            return pa.array(done, pa.string())

        kept = kept.withColumn("text", cut("text", "spans"))
        if "n_chars" in columns:
            columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*[column.alias(c) for c, column in columns.items()])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, which items, and whether that is too much."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_overlap(docs, read_table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "contaminated",
    )
