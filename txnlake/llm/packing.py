"""Pack tokenised documents into as few fixed-size training sequences as possible.

Documents longer than a sequence are cut into full pieces; every other document stays whole.
Which pieces share a sequence only depends on how many pieces there are of each length, so the
packing problem is solved on that histogram (at most ``capacity`` rows, whatever the corpus size):

1. *dominance reduction* (Martello and Toth, 1990): while some small set of pieces containing the
   longest open piece provably does at least as well as any other set with that piece, the set is
   fixed as a finished sequence, for as many copies as the histogram allows;
2. *best fit decreasing* places what is left.

Spark then numbers the pieces of each length in parallel and looks every piece's place up in the
plan.  No sequence is ever assembled in one place.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from txnlake.llm.common import read_table, save_table, shuffle_partitions, slices, without

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
# Distinct words whose ids one worker remembers before it starts afresh.
REMEMBERED_WORDS = 600_000
_PUNCTUATION = "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"


# --- tokenisation ---------------------------------------------------------------------------


class WordEncoder:
    """Token ids of whole texts, from a lower-casing tokenizer whose words never span white space and
    whose last token of a word is marked by an end-of-word suffix.

    Each distinct word is encoded once and its ids are kept as packed bytes, which makes a text's
    ids a plain join; this is several times faster than encoding the texts themselves."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._known: dict[str, bytes] = {}

    def _encode_letters(self, words: list[str]) -> None:
        """Words of letters only are one unit each to the tokenizer, so they can share a call."""
        for at in range(0, len(words), 2000):
            some = words[at : at + 2000]
            ids = np.asarray(self._tokenizer.encode(" ".join(some), add_special_tokens=False).ids, dtype="<u4")
            cuts = (4 * (np.flatnonzero(self._ends_word[ids]) + 1)).tolist()
            if len(cuts) == len(some):
                data = ids.tobytes()
                self._known.update(zip(some, [data[a:b] for a, b in zip([0, *cuts], cuts)]))
            else:  # the tokenizer takes a letter for something else
                self._encode_singly(some)

    def _encode_singly(self, words: list[str]) -> None:
        for word, got in zip(words, self._tokenizer.encode_batch(words, add_special_tokens=False)):
            self._known[word] = np.asarray(got.ids, dtype="<u4").tobytes()

    @staticmethod
    def _is_letters(word: str) -> bool:
        """Whether a word is of letters only, also as the tokenizer writes it: composed and in lower case."""
        return word.isalpha() and (word.isascii() or normalize("NFC", word).lower().isalpha())

    def _learn(self, words: set[str]) -> None:
        known = self._known
        new = words.difference(known)
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new = words
        letters, other, parts = set(), set(), []
        for word in new:
            if self._is_letters(word):
                letters.add(word)
                continue
            # "word," always falls apart into the ids of "word" and ",": learn the parts once.
            stem = word.rstrip(_PUNCTUATION)
            if self._is_letters(stem):
                rest = word[len(stem) :]
                letters.add(stem)
                other.add(rest)
                parts.append((word, stem, rest))
            else:
                other.add(word)
        self._encode_letters(list(letters.difference(known)))
        self._encode_singly(list(other.difference(known)))
        for word, stem, rest in parts:
            known[word] = known[stem] + known[rest]

    @staticmethod
    def _words(text: str) -> list[str]:
        # Lower case first, so that fewer words differ; not where context or case matters to it.
        if not any(sign in text for sign in ("\u03a3", "\u0130", "<|")):
            text = text.lower()
        return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        words = [self._words(t) for t in texts]
        self._learn(set(chain.from_iterable(words)))
        ids = self._known.__getitem__
        return [b"".join(map(ids, w)) for w in words]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Token pieces of every document: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length`` and ``ids``.

    A document is its text's ids and then ``end_id``; NULL text counts as empty, so every row of
    ``docs`` gives at least one piece.  Rows with a repeated or NULL ``doc_id`` each give their own
    pieces.  Columns other than ``doc_id`` and ``text`` are not used.  ``tokenizer_file`` is read
    here and sent to the workers, which need no copy of it."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            for first, texts in slices(batch.column("text"), 2 << 20):
                rows, number, start, length, data = [], [], [], [], []
                for i, ids in enumerate(encoder.encode(texts)):
                    n = len(ids) // 4 + 1
                    data += [ids, end]
                    for k, at in enumerate(range(0, n, capacity)):
                        rows.append(first + i)
                        number.append(k)
                        start.append(at)
                        length.append(min(capacity, n - at))
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(data), dtype="<i4"))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(rows, pa.int64())),
                        pa.array(number, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets), values),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    schema = f"doc_id {id_type}, piece int, start long, length long, ids array<int>"
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


# --- the plan over the histogram of lengths -------------------------------------------------


class _Plan:
    """Where the pieces of each length go: runs of pieces filling a range of sequences."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.runs: dict[int, list[tuple[int, int, int, int]]] = {}

    def open(self, n: int) -> int:
        first = self.sequences
        self.sequences += n
        return first

    def place(self, size: int, pieces: int, first: int, each: int, offset: int) -> None:
        """``pieces`` pieces go to sequences ``first``, ``first + 1``, ..., ``each`` to a sequence."""
        self.runs.setdefault(size, []).append((pieces, first, each, offset))


def _dominating_set(size: int, counts: dict[int, int], sizes: np.ndarray, capacity: int) -> list[int] | None:
    """Sizes that may share a sequence with ``size`` for good, or None if nothing is proven.

    ``sizes`` are the open sizes in ascending order and ``counts`` their numbers, both without the
    piece in question.  A set is safe if every other set that fits can be exchanged for it, piece
    by piece, without needing more room elsewhere."""
    room = capacity - size
    fitting = sizes[: np.searchsorted(sizes, room, side="right")]
    if not len(fitting):
        return []
    largest = int(fitting[-1])
    smallest = int(fitting[0])
    second = smallest if counts[smallest] > 1 else int(fitting[1]) if len(fitting) > 1 else capacity + 1
    if largest == room or smallest + second > room:
        return [largest]
    smallest_three = []
    for s in fitting[:3]:
        smallest_three += [int(s)] * min(3, counts[int(s)])
    if len(smallest_three) >= 3 and sum(smallest_three[:3]) <= room:
        return None  # three more pieces may fit: no proof
    partner_at = np.searchsorted(fitting, room - fitting, side="right") - 1
    best, pair = -1, None
    for a, at in zip(fitting.tolist(), partner_at.tolist()):
        if at >= 0 and fitting[at] == a and counts[a] < 2:
            at -= 1
        if at >= 0 and (a + int(fitting[at]), max(a, int(fitting[at]))) > (best, max(pair or (0, 0))):
            best, pair = a + int(fitting[at]), (max(a, int(fitting[at])), min(a, int(fitting[at])))
    if largest >= best:
        return [largest]
    if pair[0] != largest:
        return None
    # Another pair could only do better with both pieces larger than the smaller one chosen here.
    between = []
    for s in fitting[np.searchsorted(fitting, pair[1], side="right") :][:3].tolist():
        between += [s] * min(2, counts[s] - (s == pair[0]))
    if len(between) >= 2 and between[0] + between[1] <= room:
        return None
    return list(pair)


def _reduce(counts: dict[int, int], plan: _Plan) -> None:
    """Fix dominating sets, longest pieces first, until a whole pass proves nothing more."""
    progress = True
    while progress:
        progress = False
        for size in sorted(counts, reverse=True):
            while counts.get(size, 0):
                counts[size] -= 1
                open_sizes = np.array(sorted(s for s, n in counts.items() if n), dtype=np.int64)
                partners = _dominating_set(size, counts, open_sizes, plan.capacity)
                counts[size] += 1
                if partners is None:
                    break
                members = [size, *partners]
                copies = min(counts[s] // members.count(s) for s in set(members))
                first, offset = plan.open(copies), 0
                for s in members:
                    plan.place(s, copies, first, 1, offset)
                    counts[s] -= copies
                    offset += s
                progress = True
        for size in [s for s, n in counts.items() if not n]:
            del counts[size]


def _best_fit(counts: dict[int, int], plan: _Plan) -> None:
    """Best fit decreasing, on groups of sequences with the same room left."""
    room: dict[int, list[tuple[int, int]]] = {}
    gaps: list[int] = []

    def add(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in room:
                room[gap] = []
                insort(gaps, gap)
            room[gap].append((first, n))

    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            at = bisect_left(gaps, size)
            if at < len(gaps):
                gap = gaps[at]
                first, n = room[gap].pop()
                if not room[gap]:
                    del room[gap], gaps[at]
            else:
                gap = plan.capacity
                n = -(-left // (gap // size))
                first = plan.open(n)
            each = gap // size
            full = min(n, left // each)
            if full:
                plan.place(size, full * each, first, each, plan.capacity - gap)
                add(gap - each * size, first, full)
                left -= full * each
            if full < n and left:  # fewer pieces left than fill the next sequence
                plan.place(size, left, first + full, left, plan.capacity - gap)
                add(gap - left * size, first + full, 1)
                full, left = full + 1, 0
            add(gap, first + full, n - full)


def plan_packing(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> _Plan:
    """Plan the packing of ``histogram`` (length -> number of pieces) into sequences."""
    if any(size < 1 or size > capacity for size in histogram):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    plan, counts = _Plan(capacity), {s: n for s, n in histogram.items() if n}
    _reduce(counts, plan)
    _best_fit(counts, plan)
    return plan


# --- placing every piece --------------------------------------------------------------------


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece``, ``start`` and ``length``.

    All other columns pass through; columns already named like the two new ones are replaced.
    ``pieces`` is read twice, so pass a stored table.  An empty table stays empty."""
    spark = pieces.sparkSession
    pieces = without(pieces, "sequence_id", "offset")
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_packing(histogram, capacity)

    # Pieces of one length are numbered in groups: at most a quarter of a partition's share each.
    group = max(50, sum(histogram.values()) // (4 * shuffle_partitions(spark)))
    rows = [(size, -(-n // group)) for size, n in histogram.items()]
    salts = spark.createDataFrame(rows, "length long, _salts long")
    salted = pieces.join(F.broadcast(salts), "length").withColumn(
        "_salt", F.expr("pmod(xxhash64(doc_id, piece, start), _salts)")
    )
    sizes = salted.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy("length").orderBy("_salt")
    before = sizes.select("length", "_salt", (F.sum("_n").over(order) - F.col("_n")).alias("_before"))

    # One row per group: at most 4 * partitions + capacity rows, whatever the input.
    tie = F.xxhash64(*[F.col(f"`{c}`") for c in pieces.columns])
    within = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece", tie)
    numbered = salted.withColumn("_nth", F.row_number().over(within) - 1)
    numbered = numbered.join(F.broadcast(before), ["length", "_salt"])

    # The plan as flat arrays over all pieces, ordered by length and then by number.
    firsts, runs, total = {}, [], 0
    for size in sorted(histogram):
        firsts[size] = total
        for n, first, each, offset in plan.runs[size]:
            runs.append((total, first, each, offset, size))
            total += n
    table = np.array(runs, dtype=np.int64).reshape(-1, 5)
    known = np.array(sorted(firsts), dtype=np.int64)
    known_first = np.array([firsts[s] for s in known.tolist()], dtype=np.int64)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        sizes_, nth = length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False)
        position = known_first[np.searchsorted(known, sizes_)] + nth
        run = table[np.searchsorted(table[:, 0], position, side="right") - 1]
        k = position - run[:, 0]
        return pa.StructArray.from_arrays(
            [pa.array(run[:, 1] + k // run[:, 2]), pa.array(run[:, 3] + k % run[:, 2] * run[:, 4])],
            names=["sequence_id", "offset"],
        )

    placed = numbered.withColumn("_place", place("length", F.col("_before") + F.col("_nth")))
    return placed.select(*[F.col(f"`{c}`") for c in pieces.columns], "_place.sequence_id", "_place.offset")


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each row's token ids as little-endian unsigned 32-bit integers."""
    from zlib import crc32

    values = np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), dtype="<u4")
    at = ids.offsets.to_numpy()
    return pa.array([crc32(values[a:b]) for a, b in zip(at[:-1], at[1:])], pa.int64())


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token piece of ``documents`` lies in the packed training sequences, with a
    checksum of its ids."""
    pieces = tokenize(read_table(spark, folder, "documents"), tokenizer_path())
    digests = pieces.select("doc_id", "piece", "start", "length", ids_crc32("ids").alias("ids_crc32"))
    return pack(save_table(digests, "packing-pieces"))
