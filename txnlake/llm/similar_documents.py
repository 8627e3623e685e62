"""Near-duplicate documents by the word shingles they share, found by SuperMinHash signatures.

A document's set holds its distinct shingles of lower-cased words, as 64-bit hashes.  Documents are linked if
their sets have a Jaccard similarity of at least 0.8.

* *Signature* (SuperMinHash, Ertl 2017): every element of a set deals random values to the signature's
  places in the order of a permutation of its own, the j-th value lying between j and j + 1.  Each place keeps its
  least value, so dealing stops as soon as no place holds more than j.
* *Banding*: equal groups of ``ROWS`` places put two documents into one candidate group.  A pair with similarity
  0.8 shares none of the ``BANDS`` with a chance of three in a million.
* *Verification*: within a candidate group, whole sets are compared.  Groups of any size are worked through in
  blocks of bounded size, see ``verified_links``.
* *Grouping*: union-find joins linked documents inside a block, and ``components`` joins the blocks' results.

Equal sets are compared once, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.common import read_table, save_table, slices
from txnlake.llm.components import components

BANDS, ROWS = 42, 6
PLACES = BANDS * ROWS
SIMILAR = 80  # per cent
# What the sets compared in one task may weigh: a set weighs its shingles and SET_WEIGHT.
BLOCK_WEIGHT, SET_WEIGHT = 1_000_000, 100
REMEMBERED_WORDS = 500_000
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * _B
    x = (x ^ (x >> np.uint64(27))) * _C
    return x ^ (x >> np.uint64(31))


# --- sets and signatures --------------------------------------------------------------------


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        value = self[word] = xxh64_intdigest(word, 42)
        return value


_hashes = _WordHashes()


def shingle_set(text: str, shingle: int = 2) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text's words (A-Z lower-cased, split at ASCII white space).
    A text with fewer words has one shingle, of all its words; one without words has none."""
    if len(_hashes) > REMEMBERED_WORDS:
        _hashes.clear()
    words = text.encode().lower().split()
    values = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(shingle, len(values))
    if not width:
        return values
    joined = np.full(len(values) - width + 1, width, dtype=np.uint64)
    for at in range(width):
        joined = _mix(joined * _A + values[at : at + len(joined)])
    return np.unique(joined)


def signatures(sets: list[np.ndarray], places: int = PLACES) -> np.ndarray:
    """The SuperMinHash signature of every set, one row each.  The empty set's holds only the largest value."""
    found = np.full((len(sets), places), np.iinfo(np.int64).max)
    width = max(1, (8 << 20) // places)  # elements whose permutations are held at once
    first = 0
    while first < len(sets):
        last, size = first, 0
        while last < len(sets) and (last == first or size + len(sets[last]) <= width):
            size += len(sets[last])
            last += 1
        for at in range(0, size if last == first + 1 else 1, width):  # a very large set goes in parts
            some = [sets[first][at : at + width]] if last == first + 1 else sets[first:last]
            _deal(found[first:last], some)
        first = last
    return found


def _deal(found: np.ndarray, sets: list[np.ndarray]) -> None:
    places = found.shape[1]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate(sets)
    order = None
    for j in range(places):
        random = _mix(element + np.uint64((2 * j + 1) * int(_A) % 2**64))
        at = j + (_mix(random ^ _C) % np.uint64(places - j)).astype(np.int64)
        value = (np.int64(j) << 53) + (random >> np.uint64(11)).astype(np.int64)
        if order is None:
            place = at
        else:
            rows = np.arange(len(order))
            place = order[rows, at].astype(np.int64)
            order[rows, at] = order[:, j]
        np.minimum.at(found.reshape(-1), owner * places + place, value)
        open_sets = found.max(axis=1) >= np.int64(j + 1) << 53  # others can't fall any more
        live = open_sets[owner]
        if not live.any():
            return
        if order is None:
            owner, element, at = owner[live], element[live], at[live]
            order = np.tile(np.arange(places, dtype=np.int16), (len(element), 1))
            order[np.arange(len(order)), at] = 0
        elif live.sum() < 0.7 * len(live):
            owner, element, order = owner[live], element[live], order[live]


def _bands(found: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature."""
    parts = found.view(np.uint64).reshape(len(found), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for row in range(ROWS):
        keys = _mix(keys * _A + parts[:, :, row])
    return keys.view(np.int64)


def _lists(values: np.ndarray, lengths) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]).astype(np.int32)), pa.array(values))


def _digest(members: np.ndarray) -> bytes:
    from xxhash import xxh3_128_digest

    return xxh3_128_digest(members.tobytes())


def _marked(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` (of the set; NULL if it is empty) and ``bands`` of every document."""

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                sets = [shingle_set(t, shingle) for t in texts]
                digests = [_digest(s) if len(s) else None for s in sets]
                bands = _bands(signatures(sets))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(digests, pa.binary()), _lists(bands.ravel(), [BANDS] * len(sets))],
                    ["doc_id", "n_shingles", "digest", "bands"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        marks, f"doc_id {id_type}, n_shingles long, digest binary, bands array<long>"
    )


# --- verification ---------------------------------------------------------------------------


def linked_sets(sets: list[np.ndarray], chosen: np.ndarray, similar: int = SIMILAR) -> np.ndarray:
    """A group number for each set: what follows from all links between a chosen set and any other.

    Each chosen set is compared with all sets that are not in its group yet (union-find)."""
    sizes = np.array([len(s) for s in sets])
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    group, marked = np.arange(len(sets)), np.zeros(len(names), dtype=np.int32)
    for i in np.flatnonzero(chosen):
        others = np.flatnonzero((group != group[i]) & (100 * np.minimum(sizes, sizes[i]) >= similar * np.maximum(sizes, sizes[i])))
        if not len(others):
            continue
        marked[flat[starts[i] : starts[i + 1]]] = 1
        if 2 * len(others) > len(sets):
            shared = np.add.reduceat(marked[flat], starts[:-1])[others]
        else:
            shared = np.array([marked[flat[starts[o] : starts[o + 1]]].sum() for o in others])
        marked[flat[starts[i] : starts[i + 1]]] = 0
        near = others[100 * shared >= similar * (sizes[others] + sizes[i] - shared)]
        group[np.isin(group, group[near])] = group[i]
    return group


def _block_links(rows: F.Column) -> F.Column:
    """Links inside one block, as a forest: array of (a, b)."""

    @F.arrow_udf("array<struct<a: binary, b: binary>>")
    def links(blocks: pa.Array) -> pa.Array:
        found = []
        for block in blocks:
            held = block.values
            sets = [s.values.to_numpy().view(np.uint64) for s in held.field("members")]
            digests, chosen = held.field("digest").to_pylist(), held.field("chosen").to_numpy(zero_copy_only=False)
            group = linked_sets(sets, chosen)
            _, first = np.unique(group, return_index=True)
            root = dict(zip(group[first], first))
            found.append([{"a": digests[i], "b": digests[root[g]]} for i, g in enumerate(group) if root[g] != i])
        return pa.array(found, pa.list_(pa.struct([("a", pa.binary()), ("b", pa.binary())])))

    return links(rows)


def verified_links(groups: DataFrame, block_weight: int = BLOCK_WEIGHT) -> DataFrame:
    """Edges ``a``, ``b`` that connect the sets of every candidate group as all links in it would.

    ``groups`` has one row per set: ``family`` (its candidate group), ``digest`` and ``members``.  In each round a
    bounded number of a group's sets is chosen and compared with every set of the group, which is spread over as many
    blocks as it needs.  A chosen set is done afterwards.  Sets outside the group's largest component are
    chosen first, since a group is finished once the sets that are left are all connected.  So a
    group that fits one block takes one round, and a huge group of close copies two or three."""
    left = groups.withColumn("component", F.col("digest"))
    weight = F.size("members") + F.lit(SET_WEIGHT)
    found, turn = None, 0
    while True:
        turn += 1
        parts = left.groupBy("family", "component").agg(F.sum(weight).alias("part"))
        totals = parts.groupBy("family").agg(
            F.sum("part").alias("total"), F.max(F.struct("part", "component")).alias("_most"), F.count(F.lit(1)).alias("n")
        )
        # In a group that fits one block all are chosen; else those outside the largest component, or a share of them.
        small = F.col("total") <= block_weight
        totals = save_table(totals.where("n > 1").select(
            "family", small.alias("small"), F.col("_most.component").alias("main"),
            (F.lit(block_weight) / F.greatest(F.col("total") - F.col("_most.part"), F.lit(1))).alias("share"),
            F.ceil(F.col("total") / block_weight).cast("int").alias("blocks"),
        ), "similar-families")
        if totals.isEmpty():
            break
        luck = F.pmod(F.xxhash64("digest", F.lit(turn)), F.lit(1 << 30)) / (1 << 30)
        chosen = F.col("small") | ((F.col("component") != F.col("main")) & (luck < F.col("share")))
        dealt = save_table(left.join(totals, "family").withColumn("chosen", chosen), "similar-round")
        own = F.pmod(F.xxhash64("digest"), "blocks").cast("int")
        places = F.when(F.col("chosen"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
        blocks = dealt.select("family", F.explode(places).alias("block"), F.struct("digest", "members", "chosen").alias("row"))
        packed = blocks.groupBy("family", "block").agg(F.collect_list("row").alias("rows"))
        edges = packed.select(F.explode(_block_links(F.col("rows"))).alias("e")).select("e.a", "e.b")
        found = save_table(edges if found is None else found.union(edges), "similar-links")
        left = dealt.where("NOT chosen").select("family", "digest", "members")
        if left.isEmpty():
            break
        known = components(found)
        left = left.join(known, F.col("digest") == F.col("vertex"), "left").select(
            "family", "digest", "members", F.coalesce(known["component"], "digest").alias("component")
        )
    return found if found is not None else groups.select(F.col("digest").alias("a"), F.col("digest").alias("b")).limit(0)


def similar_documents(docs: DataFrame, shingle: int = 5, block_weight: int = BLOCK_WEIGHT) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` of the group, one row for each row
    of ``docs``.  NULL texts and texts without words have no shingles and are linked with nothing.  Rows that share
    a ``doc_id`` are judged each by its own text; a NULL ``doc_id`` counts as none.  Other columns are not used."""
    marked = save_table(_marked(docs, shingle), "similar-marked")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    sets = save_table(
        marked.where("digest IS NOT NULL").groupBy("digest").agg(F.min(first).alias("first"), F.first("bands").alias("bands")),
        "similar-sets",
    )
    banded = sets.select("digest", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("digest").alias("hub"), F.max("digest").alias("_last")).where("hub <> _last")
    candidates = components(banded.join(shared, "band").where("digest <> hub").select(F.col("digest").alias("a"), F.col("hub").alias("b")))
    families = save_table(candidates.select(F.col("vertex").alias("digest"), F.col("component").alias("family")), "similar-candidates")
    # Only candidates' sets are made again, from the first document that has each.
    named = families.join(sets, "digest").select("digest", "family", F.col("first.doc_id").alias("_id"))
    texts = docs.select("doc_id", "text").join(named.select("_id").distinct(), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    groups = save_table(_sets(texts, shingle).dropDuplicates(["digest"]).join(families, "digest"), "similar-groups")
    grouped = components(verified_links(groups, block_weight))
    owner = sets.join(grouped, F.col("digest") == F.col("vertex"), "left").select(
        "digest", "first", F.coalesce("component", "digest").alias("component")
    )
    owner = save_table(owner, "similar-owners")
    lowest = owner.groupBy("component").agg(F.min("first").alias("lowest"))
    labels = owner.join(lowest, "component").select(F.col("digest").alias("_digest"), F.col("lowest.doc_id").alias("_first"))
    lonely = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("_first"))
    return marked.join(labels, F.col("digest") == F.col("_digest"), "left").select(
        "doc_id", "n_shingles", lonely.alias("component_id")
    )


def _sets(docs: DataFrame, shingle: int) -> DataFrame:
    """``digest`` and ``members`` of every document that has shingles."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column("text")):
                sets = [s for s in (shingle_set(t, shingle) for t in texts) if len(s)]
                if sets:
                    values = np.concatenate(sets).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([_digest(s) for s in sets], pa.binary()), _lists(values, [len(s) for s in sets])],
                        ["digest", "members"],
                    )

    return docs.select("text").mapInArrow(members, "digest binary, members array<long>")


def document_similarity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document by shingles of two words, and whether it is the one to keep."""
    found = similar_documents(read_table(spark, folder, "documents"), shingle=2)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
