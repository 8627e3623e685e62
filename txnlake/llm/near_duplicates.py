"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

A document's 64-bit fingerprint has each bit set if most of its word shingles' hashes have it set.
Documents are linked if their fingerprints differ in at most two bits.

Candidates come from equal keys instead of comparing everything with everything.  The fingerprint is
cut into three segments.  Two differing bits leave at least one segment untouched (pigeonhole), and the
next segment differs in at most two bits.  That segment is decoded to nearby codewords of the perfect
binary Golay code [23, 12, 7]: one codeword if it is within distance 2, else the six codewords within
distance 4.  Any two words at distance 2 or less have a codeword in common, so a key made of the
untouched segment and one codeword index finds every link.  The true distance is checked afterwards.

Fingerprints are compared once each, however many documents share them, and groups only give a spanning
forest of their links, never all pairs.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.common import read_table, save_table, slices
from txnlake.llm.components import components

MAX_DISTANCE = 2
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
# Fingerprints under one key that are compared with each other directly; more go the way of _by_flip.
DIRECT = 512


# --- fingerprints ---------------------------------------------------------------------------


def simhash(text: str, shingle: int = 3) -> int:
    """64-bit fingerprint of a text's lower-cased word shingles (A-Z only), hashed by XXH64 with seed 42.

    Words are split at ASCII white space.  A text with fewer words than a shingle has one shingle, of all
    its words; a text without words has fingerprint 0."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxh64_intdigest(joined, 42)
    length = np.fromiter(map(len, words), np.int64, len(words)) + 1
    after = np.cumsum(length)
    first = (after - length)[: len(words) - shingle + 1].tolist()
    last = (after - 1)[shingle - 1 :].tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in zip(first, last)), ">u8", len(first))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The ``simhash`` of a text column as a signed 64-bit number; 0 for NULL."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        values = [simhash(t, shingle) for _, some in slices(texts) for t in some]
        return pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    return hashed(text)


# --- fuzzy keys -----------------------------------------------------------------------------


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words modulo the Golay code's generator polynomial; 0 for codewords."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (0b101011100011 << (bit - 11)), rest)
    return rest


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """For each of the 2048 syndromes, the error patterns that lead to the chosen codewords: the unique
    one of weight 3 or less, and for weight 3 also the five of weight 4.  Rows are padded by repetition."""
    table = np.zeros((2048, 6), dtype=np.int64)
    for weight in (1, 2, 3):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)])
        table[_syndromes(patterns)] = patterns[:, None]
    deep = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), 4)])
    at = _syndromes(deep)
    order = np.argsort(at, kind="stable")
    table[at[order][::5], 1:] = deep[order].reshape(-1, 5)
    return table


def fuzzy_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Keys of each fingerprint, 18 columns (some repeated): two fingerprints that differ in at most two
    bits have an equal key."""
    bits = fingerprints.astype(np.int64).view(np.uint64)
    parts = [(bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    keys = []
    for i, exact in enumerate(parts):
        fuzzy = parts[(i + 1) % 3]
        codewords = fuzzy[:, None] ^ _errors()[_syndromes(fuzzy)]
        keys.append(i << 40 | exact[:, None] << 12 | codewords >> 11)
    return np.concatenate(keys, axis=1)


def _keys(value: Column) -> Column:
    @F.arrow_udf("array<long>")
    def keyed(values: pa.Array) -> pa.Array:
        keys = fuzzy_keys(values.to_numpy(zero_copy_only=False))
        offsets = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))

    return F.array_distinct(keyed(value))


# --- links ----------------------------------------------------------------------------------


def _forest(values: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the first one of its component within the group."""
    bits = values.view(np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= distance
    label = np.arange(len(values))
    while True:
        lower = np.where(near, label[None, :], len(values)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return values[label]
        label = lower


def _in_group(values: Column, distance: int) -> Column:
    """Links within a short list of fingerprints, as a forest: array of (a, b)."""

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def linked(groups: pa.Array) -> pa.Array:
        at, flat = groups.offsets.to_numpy(), groups.values.to_numpy(zero_copy_only=False)
        a, b, count = [], [], [0]
        for first, last in zip(at[:-1], at[1:]):
            group = flat[first:last]
            root = _forest(group, distance)
            other = root != group
            a.append(group[other])
            b.append(root[other])
            count.append(int(other.sum()))
        pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(x or [[]]).astype(np.int64)) for x in (a, b)], ["a", "b"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(count).astype(np.int32)), pairs)

    return linked(values)


def _by_flip(values: DataFrame) -> DataFrame:
    """All links among very many similar fingerprints, as edges.

    Two differ in at most two bits exactly if flipping at most one bit in each can make them equal.  At
    most 65 fingerprints can meet in one such value, so no group is large."""
    flips = F.expr("transform(sequence(0, 64), i -> if(i = 64, value, value ^ shiftleft(1L, i)))")
    near = values.select("value", F.explode(flips).alias("_at")).groupBy("_at").agg(F.collect_set("value").alias("_all"))
    return near.where("size(_all) > 1").select(F.explode("_all").alias("a"), F.array_min("_all").alias("b")).where("a <> b")


def links(values: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges ``a``, ``b`` that connect the distinct fingerprints ``value`` exactly as all pairs within
    ``distance`` bits would."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find links of at most {MAX_DISTANCE} bits")
    keyed = save_table(values.select("value", F.explode(_keys(F.col("value"))).alias("key")), "simhash-keys")
    shared = save_table(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "simhash-shared")
    met = save_table(keyed.join(shared, "key"), "simhash-groups")
    small = met.where(F.col("n") <= DIRECT).groupBy("key").agg(F.collect_list("value").alias("_all"))
    direct = small.select(F.explode(_in_group(F.col("_all"), distance)).alias("_e")).select("_e.a", "_e.b")
    large = _by_flip(met.where(F.col("n") > DIRECT).select("value").distinct())
    return direct.union(large.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance) if distance < 2 else large)


def _components(marked: DataFrame, distance: int) -> tuple[DataFrame, DataFrame]:
    """The component of each ``fingerprint`` of ``marked``, and the smallest ``first`` of each component."""
    firsts = save_table(marked.groupBy(F.col("fingerprint").alias("value")).agg(F.min("first").alias("_first")), "simhash-values")
    grouped = components(links(firsts, distance))
    owner = firsts.join(grouped, F.col("value") == F.col("vertex"), "left").select(
        "value", "_first", F.coalesce("component", "value").alias("_component")
    )
    return owner, owner.groupBy("_component").agg(F.min("_first").alias("first"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (a signed number) and ``component_id``, the smallest ``doc_id`` of
    the group; one row for each row of ``docs``.  NULL and empty texts have fingerprint 0 and are linked
    like any other.  Other columns are not used."""
    marked = save_table(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")), "simhash-marked")
    owner, lowest = _components(marked.withColumn("first", F.col("doc_id")), distance)
    named = save_table(
        owner.join(lowest, "_component").select("value", F.col("first").alias("component_id")), "simhash-components"
    )
    return marked.join(named, F.col("fingerprint") == F.col("value")).select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest ``doc_id``.

    Of rows that share that ``doc_id`` one stays; a row with a NULL ``doc_id`` stays only if its group has no other."""
    # Row numbers hold only for one reading of the input, so they are stored with it.
    numbered = save_table(docs.withColumn("_row", F.monotonically_increasing_id()), "simhash-rows")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("first")
    marked = save_table(numbered.select(order, fingerprint(F.col("text"), shingle).alias("fingerprint")), "simhash-marked")
    _, lowest = _components(marked, distance)
    dropped = marked.select("first._row").join(lowest.select("first._row"), "_row", "left_anti")
    return numbered.join(dropped, "_row", "left_anti").select([F.col(f"`{c}`") for c in docs.columns])


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint as 16 hexadecimal digits."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=3, distance=2)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
