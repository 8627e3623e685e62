"""Remove passages that repeat earlier text, word for word, anywhere in the corpus.

A window is a fixed number of consecutive words.  Equal windows must meet to be compared, but sending every
window on its own would multiply the text.  So each window is assigned to its minimiser, the short word
sequence inside it with the lowest hash, and consecutive windows with the same minimiser travel together as
one packed string (a super-k-mer) to the bucket of that minimiser.  Equal windows have equal minimisers and
so share a bucket, where they are sorted and all but the earliest are marked.

Very common passages would fill a bucket.  Word sequences that stand in many documents are therefore passed
over as minimisers wherever a rarer one is at hand; and strings that repeat within one piece of input are
sent once, as all their later copies at other places are known to be repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.common import read_table, save_table, shuffle_partitions, slices, without

WINDOW = 20
MINIMISER = 6
# A word sequence found in more than this share of all documents is common.
COMMON_SHARE = 0.002
# Words that one bucket should receive; a bucket is sorted in one piece.
BUCKET_WORDS = 2_000_000
_SLICE = 8 << 20
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _M2
    x = (x ^ (x >> np.uint64(32))) * _M2
    return x ^ (x >> np.uint64(32))


def _joined(values: np.ndarray, count: int) -> np.ndarray:
    """A hash of every ``count`` consecutive values; sequences of 1, 2, 4, ... are combined as needed."""
    if len(values) < count:
        return values[:0]
    result, done, power, width, unit = None, 0, values, 1, int(_M1)
    while True:
        if count & width:
            if result is None:
                result, factor = power, unit
            else:  # the ``done`` values handled so far come behind ``width`` new ones
                n = min(len(result) - width, len(power))
                result = power[:n] * np.uint64(factor) + result[width : width + n]
                factor = factor * unit % 2**64
            done += width
        if done == count:
            return result
        power, unit, width = power[:-width] * np.uint64(unit) + power[width:], unit * unit % 2**64, 2 * width


def _lowest(values: np.ndarray, count: int) -> np.ndarray:
    """The minimum of every ``count`` consecutive values."""
    width, power = 1, values
    while 2 * width <= count:
        power, width = np.minimum(power[:-width], power[width:]), 2 * width
    rest = count - width
    return np.minimum(power[: len(power) - rest], power[rest:]) if rest else power


class _Words:
    """The words of several texts, side by side: their hashes, and where each text begins."""

    def __init__(self, texts: list[str]):
        from xxhash import xxh64_intdigest

        split = [t.encode().split() for t in texts]
        self.count = np.fromiter(map(len, split), np.int64, len(split))
        self.first = np.concatenate([[0], np.cumsum(self.count)])
        words = [w for some in split for w in some]
        self.data = b" ".join(words)
        encoded = pa.array(words, pa.binary()).dictionary_encode()
        hashes = np.fromiter(map(xxh64_intdigest, encoded.dictionary.to_pylist()), np.uint64, len(encoded.dictionary))
        index = encoded.indices.to_numpy()
        self.hash = hashes[index]
        length = pc.binary_length(encoded.dictionary).to_numpy(zero_copy_only=False).astype(np.int64)
        self.end = np.cumsum(length[index] + 1) - 1  # in data
        self.start = np.concatenate([[0], self.end[:-1] + 1])

    def minimisers(self) -> np.ndarray:
        """Hashes of all short sequences; those that run over two texts are no use."""
        return _mixed(_joined(self.hash, MINIMISER)) >> np.uint64(1)


def _common_sequences(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Hashes of the word sequences that are too common for minimisers, and the number of all words.

    Each piece of input reports those common in itself, so the result has at most about (words per document /
    COMMON_SHARE) entries, however large the corpus."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column("text"), _SLICE):
                words = _Words(texts)
                found, times = np.unique(words.minimisers(), return_counts=True)
                many = times > max(3, COMMON_SHARE * len(texts))
                # The row without a hash carries the totals.
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([None, *found[many].tolist()], pa.int64()),
                        pa.array([len(texts), *times[many].tolist()], pa.int64()),
                        pa.array([len(words.hash), *[0] * int(many.sum())], pa.int64()),
                    ],
                    names=["hash", "n", "words"],
                )

    counts = docs.select("text").mapInArrow(counted, "hash long, n long, words long").groupBy("hash")
    sums = save_table(counts.agg(F.sum("n").alias("n"), F.sum("words").alias("words")), "repeats-common")
    total = sums.where("hash IS NULL").first()
    if total is None:
        return np.empty(0, np.uint64), 0
    rows = sums.where("hash IS NOT NULL").where(F.col("n") > COMMON_SHARE * total.n).select("hash").collect()
    return np.sort(np.array([r.hash for r in rows], dtype=np.uint64)), total.words


def _packed(docs: DataFrame, window: int, common: np.ndarray, buckets: int) -> DataFrame:
    """Super-k-mers by bucket.  A row holds many: their strings, compressed together, and for each the document
    and its first word.  Rows without strings hold repeats that are known already, as first word and end."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zstandard import ZstdCompressor

        engine = ZstdCompressor(level=1)
        for batch in batches:
            for at, texts in slices(batch.column("text"), _SLICE):
                ids = batch.column("doc_id").slice(at, len(texts)).to_numpy(zero_copy_only=False)
                by_id = np.argsort(ids, kind="stable")
                ids, words = ids[by_id], _Words([texts[i] for i in by_id])
                if len(words.hash) < window:
                    continue
                order = words.minimisers()
                if len(common):
                    near = np.minimum(np.searchsorted(common, order), len(common) - 1)
                    order = order | (common[near] == order).astype(np.uint64) << np.uint64(63)
                lowest = _lowest(order, window - MINIMISER + 1)
                owner = np.repeat(np.arange(len(ids)), words.count)
                whole = owner[: len(lowest)] == owner[window - 1 :]
                new = np.ones(len(lowest), dtype=bool)
                new[1:] = (lowest[1:] != lowest[:-1]) | (owner[1 : len(lowest)] != owner[: len(lowest) - 1])
                first = np.flatnonzero(new & whole)
                if not len(first):
                    continue
                ends = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True)) + window
                bucket = (_mixed(lowest[first]) % np.uint64(buckets)).astype(np.int64)
                start_byte, end_byte = words.start[first].tolist(), words.end[ends - 1].tolist()
                doc, word = owner[first], first - words.first[owner[first]]
                strings = [words.data[a:b] for a, b in zip(start_byte, end_byte)]
                # Rows can share a doc_id: a copy at the very place of the earliest is the same text, not a repeat.
                places = list(zip(ids[doc].tolist(), word.tolist()))
                earliest: dict[bytes, int] = {}
                fresh, repeated = np.zeros(len(first), dtype=bool), np.zeros(len(first), dtype=bool)
                for i in np.lexsort((word, ids[doc])).tolist():
                    before = earliest.setdefault(strings[i], i)
                    fresh[i] = before == i
                    repeated[i] = places[before] != places[i]
                sent = np.flatnonzero(fresh)
                sent = sent[np.argsort(bucket[sent], kind="stable")]
                cuts = np.flatnonzero(np.diff(bucket[sent], prepend=-1))
                rows = [
                    (int(bucket[some[0]]), engine.compress(b"\n".join([strings[i] for i in some])), ids[doc[some]], word[some], None)
                    for some in np.split(sent, cuts[1:])
                ]
                known = np.flatnonzero(repeated)
                if len(known):
                    upto = word[known] + ends[known] - first[known]
                    rows.append((int(bucket[known[0]] + ids[0]) % buckets, None, ids[doc[known]], word[known], upto))
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("bucket", "strings", "docs", "words", "ends"), r)) for r in rows], schema=row_type
                )

    numbers = pa.list_(pa.int64())
    row_type = pa.schema(
        [("bucket", pa.int64()), ("strings", pa.binary()), ("docs", numbers), ("words", numbers), ("ends", numbers)]
    )
    schema = "bucket long, strings binary, docs array<long>, words array<long>, ends array<long>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL").mapInArrow(pack, schema)


def repeated_windows(strings: list[bytes], docs: np.ndarray, words: np.ndarray, window: int) -> list[tuple[int, int, int]]:
    """Word ranges (document, first, end) covered by windows whose words also start earlier.

    ``strings`` are packed texts, with the document and the place of their first word."""
    order = np.lexsort((words, docs))
    docs, words = docs[order], words[order]
    split = pa.array([strings[i] for i in order], pa.string())
    parts = pc.split_pattern(split, " ")
    index = parts.values.dictionary_encode().indices.to_numpy().astype(np.int64)
    first = parts.offsets.to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(docs)), np.diff(first))
    whole = np.flatnonzero(owner[: len(owner) - window + 1] == owner[window - 1 :])
    hashes = _mixed(_joined(_mixed(index.astype(np.uint64) + _M1), window))[whole]
    # Places ascend, so the first window of each run of equal hashes is the earliest.
    by_hash = np.argsort(hashes, kind="stable")
    starts_run = np.flatnonzero(np.append(True, np.diff(hashes[by_hash]) != 0))
    earliest = np.repeat(by_hash[starts_run], np.diff(np.append(starts_run, len(by_hash))))
    later = by_hash != earliest
    here, before = whole[by_hash[later]], whole[earliest[later]]
    same = np.ones(len(here), dtype=bool)
    for k in range(window):
        same &= index[here + k] == index[before + k]
    if not same.all():  # two different windows with one hash: settle the bucket word by word
        known: dict[bytes, int] = {}
        pairs = [(w, known.setdefault(index[w : w + window].tobytes(), w)) for w in whole.tolist()]
        here, before = (np.array([p[k] for p in pairs if p[0] != p[1]], dtype=np.int64) for k in (0, 1))

    def place(at: np.ndarray) -> np.ndarray:
        return words[owner[at]] + at - first[owner[at]]

    truly = (docs[owner[here]] != docs[owner[before]]) | (place(here) != place(before))
    here = np.sort(here[truly])
    if not len(here):
        return []
    edge = np.append(True, (np.diff(here) > 1) | (np.diff(owner[here]) > 0))
    begin, final = here[edge], here[np.append(edge[1:], True)]
    return list(zip(docs[owner[begin]].tolist(), place(begin).tolist(), (place(final) + window).tolist()))


def repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word ranges ``doc_id``, ``first``, ``end`` of ``docs`` that lie in windows found earlier: in a document with a
    smaller ``doc_id``, or further up in the same one.  Ranges may overlap."""
    if window < 2 * MINIMISER:
        raise ValueError(f"windows need at least {2 * MINIMISER} words")
    common, words = _common_sequences(docs)
    # A word travels in about three strings.
    buckets = max(4 * shuffle_partitions(docs.sparkSession), 3 * words // BUCKET_WORDS)

    def mark(bucket: pa.Table) -> pa.Table:
        from zstandard import ZstdDecompressor

        engine, found = ZstdDecompressor(), []
        strings, docs_, words_ = [], [], []
        for row in range(bucket.num_rows):
            data, own, first, ends = (bucket.column(c)[row] for c in ("strings", "docs", "words", "ends"))
            if data.is_valid:
                strings += engine.decompress(data.as_py()).split(b"\n")
                docs_.append(own.values.to_numpy())
                words_.append(first.values.to_numpy())
            else:
                found += zip(own.as_py(), first.as_py(), ends.as_py())
        if strings:
            found += repeated_windows(strings, np.concatenate(docs_), np.concatenate(words_), window)
        columns = np.array(found, dtype=np.int64).reshape(-1, 3).T.copy()
        return pa.Table.from_arrays([pa.array(c) for c in columns], names=["doc_id", "first", "end"])

    packed = _packed(docs, window, common, buckets)
    return packed.groupBy("bucket").applyInArrow(mark, "doc_id long, first long, end long")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``: the words that are left, joined by one space.

    Words are split at ASCII white space and compared as they are.  Windows are judged on the input, not on what
    is left.  NULL and empty texts have no words; texts shorter than a window stay whole.  ``doc_id`` must be a
    whole number; rows without one stay whole, and rows that share one are treated alike, a window at the same
    place in both not being a repeat.  Columns with the new names are replaced."""
    plain = without(docs, "n_words", "n_removed", "kept_text", "_doc", "_ranges", "_kept")
    ranges = save_table(repeats(docs, window), "repeats-ranges")
    grouped = ranges.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("first", "end")).alias("_ranges"))

    @F.arrow_udf("struct<n_words: long, n_removed: long, kept_text: string>")
    def cut(texts: pa.Array, ranges_: pa.Array) -> pa.Array:
        total, removed, kept = [], [], []
        for text, some in zip(texts, ranges_):
            words = (text.as_py() or "").encode().split()
            stays = np.ones(len(words), dtype=bool)
            for r in some.as_py() or ():
                stays[r["first"] : r["end"]] = False
            left = words if stays.all() else [words[i] for i in np.flatnonzero(stays)]
            total.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode())
        columns = [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept_text"])

    joined = plain.join(grouped, F.col("doc_id").cast("long") == F.col("_doc"), "left")
    done = joined.withColumn("_kept", cut("text", "_ranges"))
    return done.select(*[F.col(f"`{c}`") for c in plain.columns], "_kept.n_words", "_kept.n_removed", "_kept.kept_text")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the words that are left."""
    left = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
