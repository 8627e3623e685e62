"""Which tokens of two tokenizers stand for the same text, counted over a whole corpus.

The tokens of a document's text under tokenizer A (byte-level BPE) and tokenizer B (SentencePiece) are laid over each
other by their bytes.  Positions where tokens of both end cut them into groups; an A and a B token are linked if they
share a byte.  A pair of ids counts as many documents as hold it linked.  Such counts tell how to carry embeddings or
probabilities from one vocabulary to the other.

Most pairs are plain: both tokens have the same bytes.  A map from every A id to the B id with its bytes is made
beforehand, so these pairs are counted in one vector as long as A's vocabulary.  Only the irregular pairs are
shuffled, once per block of documents.  Their totals go back to the blocks in which they occur, where each
document's sums are taken.

Neither tokenizer joins what lies on both sides of a space after a word, so each distinct word is aligned once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from io import BytesIO
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.common import read_table, save_table, slices

# Distinct words whose alignment one worker remembers before it starts afresh.
REMEMBERED_WORDS = 250_000
# Characters of text in one block, which is one row of the stored blocks.
BLOCK_CHARACTERS = 1 << 19
# Blocks that Spark's Parquet reader holds at once; by default it would load whole files of these large rows.
BLOCKS_READ_AT_ONCE = 8
# Bytes in one row group: a task holds a whole one while it writes or reads blocks.
ROW_GROUP = 16 << 20
_READER_ROWS = "spark.sql.parquet.columnarReaderBatchSize"
_MARK = "▁"  # SentencePiece's sign for a space
_DOCUMENT = ["n_a", "n_b", "n_groups", "n_links"]


def _byte_level() -> dict[str, int]:
    """The characters that byte-level tokenizers write for bytes: printable Latin-1 characters stand for themselves,
    the other bytes for the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive parts of ``values``, given where each part ends."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(total[np.concatenate([[0], ends])])


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of several ranges, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _packed(**arrays: np.ndarray) -> bytes:
    """Arrays of numbers from 0 on, compressed, each in the narrowest type that holds it."""
    file = BytesIO()
    np.savez(file, **{name: a.astype(np.min_scalar_type(a.max(initial=0))) for name, a in arrays.items()})
    return zstandard.compress(file.getvalue(), 1)


def _unpacked(data: bytes) -> dict[str, np.ndarray]:
    with np.load(BytesIO(zstandard.decompress(data))) as arrays:
        return dict(arrays)


class Aligner:
    """Aligned tokens of words, each with the space before it."""

    def __init__(self, definition_a: str, model_b: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_str(definition_a)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=model_b)
        byte_of = _byte_level()
        self.size = self._a.get_vocab_size()
        self._bytes_a = [bytes(byte_of.get(c, 0) for c in self._a.id_to_token(i)) for i in range(self.size)]
        pieces = [self._b.id_to_piece(i) for i in range(len(self._b))]
        if any("\n" in p or re.search(f"[^{_MARK}]{_MARK}", p) for p in pieces):
            raise ValueError("the second tokenizer has pieces that go on after a space or line end")
        self._bytes_b = [
            bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace(_MARK, " ").encode() for i, p in enumerate(pieces)
        ]
        same = {}
        for i, data in enumerate(self._bytes_b):
            if data not in same or self._b.is_byte(same[data]):
                same[data] = i
        #: The B id with the same bytes as each A id, or -1.
        self.identity = np.array([same.get(data, -1) for data in self._bytes_a])
        self._lengths = [np.array([len(x) for x in table]) for table in (self._bytes_a, self._bytes_b)]
        self._digits = [b"%d" % i for i in range(max(self.size, len(pieces)))]
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._groups: list[bytes] = []
        self.counts = np.zeros((4, 0), dtype=np.int64)
        self.whole = np.zeros(0, dtype=bool)  # whether the tokens' bytes are the word's
        self.links = np.zeros(0, dtype=np.int64)
        self.first_link = np.zeros(0, dtype=np.int64)

    def _encode(self, runs: list[list[str]]) -> Iterator[tuple[list[str], list[int], list[int], list[int]]]:
        """(words, their A ids, their B ids, bytes of each word) of runs of words, each encoded as one text.

        If some tokens don't give back the text, each of its words is tried alone; one that fails has no ids and bytes."""
        texts = ["".join([" " + w for w in run]) for run in runs]
        a = [e.ids for e in self._a.encode_batch_fast(texts, add_special_tokens=False)]
        # A line end keeps the tokenizer from adding a space of its own; both come as the first two pieces.
        b = [ids[2:] for ids in self._b.encode(["\n" + t for t in texts], num_threads=1)]
        for run, text, ids_a, ids_b in zip(runs, texts, a, b):
            data = text.encode()
            if b"".join([self._bytes_a[i] for i in ids_a]) == data == b"".join([self._bytes_b[i] for i in ids_b]):
                yield run, ids_a, ids_b, [len(w.encode()) + 1 for w in run]
            elif len(run) > 1:
                yield from self._encode([[w] for w in run])
            else:
                yield run, [], [], [0]

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if w and not w[-1].isspace()]
        runs = [plain[at : at + 1000] for at in range(0, len(plain), 1000)]
        runs += [[w] for w in words if not w or w[-1].isspace()]  # these may join with a space that follows
        words, ids_a, ids_b, sizes = (list(chain.from_iterable(x)) for x in zip(*self._encode(runs)))
        ids_a, ids_b = (np.array(ids, dtype=np.int64) for ids in (ids_a, ids_b))
        # All words one after another: both sides have the same bytes, so their positions agree.
        ends_a, ends_b = np.cumsum(self._lengths[0][ids_a]), np.cumsum(self._lengths[1][ids_b])
        cut = np.zeros(ends_a[-1] + 1 if len(ends_a) else 1, dtype=np.int8)
        cut[ends_a] = 1
        cut[ends_b] += 1
        cuts, both = np.flatnonzero(cut), np.flatnonzero(cut == 2)
        ends = np.cumsum(sizes)
        n_a, n_b, n_groups, n_links = (np.diff(np.searchsorted(at, ends, "right"), prepend=0) for at in (ends_a, ends_b, both, cuts))
        # Two tokens share exactly one stretch between neighbouring cuts.
        links = ids_a[np.searchsorted(ends_a, cuts)] << 32 | ids_b[np.searchsorted(ends_b, cuts)]
        self._groups += self._written(ids_a, ids_b, ends_a, ends_b, both, np.cumsum(n_a + n_b))
        self._known.update(zip(words, range(len(self._known), len(self._known) + len(words))))
        self.counts = np.concatenate([self.counts, [n_a, n_b, n_groups, n_links]], axis=1)
        self.whole = np.concatenate([self.whole, n_a > 0])
        self.links = np.concatenate([self.links, links])
        self.first_link = np.cumsum(self.counts[3]) - self.counts[3]

    def _written(self, ids_a, ids_b, ends_a, ends_b, both, word_ends) -> list[bytes]:
        """Each word's groups as text, like ``12,7|5;8|41,3;``."""
        group = np.concatenate([2 * np.searchsorted(both, ends_a), 2 * np.searchsorted(both, ends_b) + 1])
        order = np.argsort(group, kind="stable")
        side = group[order]
        last = np.append(side[1:] != side[:-1], True) if len(side) else np.zeros(0, dtype=bool)
        after = np.where(last, side % 2 + 1, 0).tolist()
        signs, digits = (b",", b"|", b";"), self._digits
        parts = [digits[i] + signs[s] for i, s in zip(np.concatenate([ids_a, ids_b])[order].tolist(), after)]
        ends = word_ends.tolist()
        return [b"".join(parts[first:end]) for first, end in zip([0, *ends], ends)]

    @staticmethod
    def _words(text: str) -> list[str]:
        spaced = " " + text
        if re.search(r"\s ", spaced):  # a space belongs to the white space before it
            return [part[1:] for part in re.split(r"(?<=\S)(?= )", spaced)]
        return text.split(" ")

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """The numbers of all words of the texts, where each text's end, and the digest of each text's groups.

        A text has no words if it is empty or some tokens don't give back its bytes."""
        words = [self._words(t) if t else [] for t in texts]
        distinct = set().union(*words)
        new = distinct.difference(self._known)
        if len(self._known) + len(new) > REMEMBERED_WORDS:
            self._forget()
            new = distinct
        if new:
            self._learn(list(new))
        number, groups = self._known.__getitem__, self._groups.__getitem__
        found, ends, digests, at = [np.zeros(0, dtype=np.int64)], [], [], 0
        for some in words:
            numbers = list(map(number, some))
            ids = np.array(numbers, dtype=np.int64)
            if len(ids) and self.whole[ids].all():
                found.append(ids)
                at += len(ids)
                digests.append(sha256(b"".join(map(groups, numbers))[:-1]).hexdigest())
            else:
                digests.append("")
            ends.append(at)
        return np.concatenate(found), np.array(ends), digests


@lru_cache(maxsize=1)
def _aligner(definition_a: str, model_b: bytes) -> Aligner:
    return Aligner(definition_a, model_b)


def _aligned_blocks(docs: DataFrame, definition_a: str, model_b: bytes) -> DataFrame:
    """One row per block of documents: its documents, its words with their links, and its irregular pairs with the
    number of documents that hold each; and one row per task that counts documents by the A id of plain pairs."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"ids array<{id_type}>, sha array<string>, {', '.join(f'{n} array<long>' for n in _DOCUMENT)}, "
        "packed array<binary>, pairs array<long>, docs array<long>, plain_docs array<long>"
    )
    names = re.findall(r"(\w+) array", schema)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition_a, model_b)
        plain_docs = np.zeros(aligner.size, dtype=np.int64)
        types = None
        for batch in batches:
            ids_type = batch.column("doc_id").type
            types = [ids_type, pa.string(), *[pa.int64()] * 4, pa.binary(), *[pa.int64()] * 3]
            for first, texts in slices(batch.column("text"), BLOCK_CHARACTERS):
                all_words, ends, digests = aligner.align(texts)
                counts = [_sums(c[all_words], ends) for c in aligner.counts]
                words, own = np.unique(all_words, return_inverse=True)
                n_links = aligner.counts[3][words]
                links = aligner.links[_spread(aligner.first_link[words], n_links)]
                pairs, link = np.unique(links, return_inverse=True)
                plain = aligner.identity[pairs >> 32] == pairs & 0xFFFFFFFF
                # Number the irregular pairs first, then the plain ones.
                place = np.empty(len(pairs), dtype=np.int64)
                order = np.argsort(plain, kind="stable")
                place[order] = np.arange(len(pairs))
                link, pairs, irregular = place[link], pairs[order], int((~plain).sum())
                # Documents by pair: each document's distinct words, then their distinct pairs.
                owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
                ordered = np.sort(owner * len(words) + own)  # the order in a document no longer matters, and this packs better
                doc, word = np.divmod(_distinct(ordered), max(len(words), 1))
                starts = np.cumsum(n_links) - n_links
                held = link[_spread(starts[word], n_links[word])]
                once = _distinct(np.repeat(doc, n_links[word]) * len(pairs) + held)
                by_pair = np.bincount(once % max(len(pairs), 1), minlength=len(pairs))
                np.add.at(plain_docs, pairs[irregular:] >> 32, by_pair[irregular:])
                steps = np.diff(ordered, prepend=0)  # small numbers
                packed = _packed(ends=ends, steps=steps, n_links=n_links, links=link, plain=pairs[irregular:] >> 32)
                row = [batch.column("doc_id").slice(first, len(texts)), digests, *counts, [packed], pairs[:irregular],
                       by_pair[:irregular], None]
                yield _row(row, types, names)
        if types is not None:
            yield _row([None] * (len(names) - 1) + [plain_docs], types, names)

    return docs.select("doc_id", "text").mapInArrow(aligned, schema)


def _row(values: list, types: list, names: list[str]) -> pa.RecordBatch:
    columns = []
    for value, kind in zip(values, types):
        if value is None:
            columns.append(pa.nulls(1, pa.list_(kind)))
        else:
            flat = value if isinstance(value, pa.Array) else pa.array(value, kind)
            columns.append(pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat))
    return pa.RecordBatch.from_arrays(columns, names)


def align_tokens(docs: DataFrame, byte_level_file: str, sentencepiece_file: str) -> tuple[DataFrame, DataFrame]:
    """(documents, pairs).

    ``documents`` has one row per row of ``docs``: ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is the most frequent one of its A id), ``count_sum`` (the links' counts) and
    ``groups_sha256`` (of the groups' ids).  NULL and empty texts, and texts that either tokenizer doesn't give back
    byte for byte, have no tokens: zeros and an empty digest.  Other columns are not used.

    ``pairs`` has ``a``, ``b`` and ``docs``, the number of documents that hold the pair linked.

    The files are read here and sent to the workers."""
    with open(byte_level_file, encoding="utf-8") as file:
        definition_a = file.read()
    with open(sentencepiece_file, "rb") as file:
        model_b = file.read()
    spark = docs.sparkSession
    blocks = save_table(
        _aligned_blocks(docs, definition_a, model_b).withColumn("block", F.monotonically_increasing_id()),
        "alignment-blocks",
        **{"parquet.block.size": ROW_GROUP},
    )
    usual = spark.conf.get(_READER_ROWS)
    spark.conf.set(_READER_ROWS, str(BLOCKS_READ_AT_ONCE))
    try:
        return _counted(blocks, docs.schema["doc_id"].dataType.simpleString(), _aligner(definition_a, model_b))
    finally:
        spark.conf.set(_READER_ROWS, usual)


def _counted(blocks: DataFrame, id_type: str, aligner: Aligner) -> tuple[DataFrame, DataFrame]:
    """(documents, pairs) of stored blocks."""
    spark = blocks.sparkSession
    numbered = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("place", "_p"))
    irregular = numbered.select("block", "place", "_p.pairs", "_p.docs")
    totals = save_table(irregular.groupBy("pairs").agg(F.sum("docs").alias("total")), "alignment-totals")

    # Both vectors are as long as A's vocabulary, whatever the corpus.
    plain, best = np.zeros(aligner.size, dtype=np.int64), np.zeros(aligner.size, dtype=np.int64)
    summed = blocks.select(F.posexplode("plain_docs").alias("a", "n")).where("n > 0").groupBy("a").agg(F.sum("n").alias("n"))
    for a, n in summed.collect():
        plain[a] = n
    highest = totals.groupBy(F.shiftright("pairs", 32).alias("a")).agg(F.max("total").alias("n"))
    for a, n in highest.collect():
        best[a] = n
    best = np.maximum(best, plain)

    def measured(block: pa.Table, counts: pa.Table) -> pa.Table:
        _aligner.cache_clear()  # this worker may still hold the words it aligned before
        row = {name: block.column(name)[0].values for name in block.column_names if name != "block"}
        known = {"pairs": row["pairs"].to_numpy(), **_unpacked(row["packed"][0].as_py())}
        words, word_ends = np.cumsum(known["steps"], dtype=np.int64), np.cumsum(known["n_links"], dtype=np.int64)
        words %= max(len(word_ends), 1)
        count = np.zeros(len(known["pairs"]) + len(known["plain"]), dtype=np.int64)
        count[counts.column("place").to_numpy()] = counts.column("total").to_numpy()
        count[len(known["pairs"]) :] = plain[known["plain"]]
        top = count == best[np.concatenate([known["pairs"] >> 32, known["plain"]])]

        def by_document(values: np.ndarray) -> np.ndarray:
            return _sums(_sums(values[known["links"]], word_ends)[words], known["ends"])

        columns = [row["ids"], *[row[n] for n in _DOCUMENT], by_document(top), by_document(count), row["sha"]]
        return pa.table([pa.array(c) for c in columns], names=["doc_id", *_DOCUMENT, "n_best", "count_sum", "groups_sha256"])

    counted = irregular.join(totals, "pairs").select(F.col("block").alias("of"), "place", "total")
    documents = blocks.where("ids IS NOT NULL").drop("docs", "plain_docs").groupBy("block").cogroup(counted.groupBy("of")).applyInArrow(
        measured, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )
    plain_pairs = spark.createDataFrame(
        [(int(a), int(aligner.identity[a]), int(plain[a])) for a in np.flatnonzero(plain)], "a long, b long, docs long"
    )
    pairs = totals.select(F.shiftright("pairs", 32).alias("a"), F.expr("pairs & 4294967295").alias("b"), F.col("total").alias("docs"))
    return save_table(documents, "alignment-documents"), pairs.unionByName(plain_pairs)


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's alignment between the byte-level and the SentencePiece tokenizer in ``TOKENIZER_DIR``."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokens(read_table(spark, folder, "documents"), *files)[0]
