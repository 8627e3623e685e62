"""Phrases whose words stand together more often than chance, for each language of a corpus.

Phrases of up to five words are counted by building a suffix tree of the corpus in independent parts (vertical
partitioning, as in ERA, Mansour et al. 2011):

1. words are counted, then pairs of frequent words.  A frequent phrase only holds frequent pairs.  Most pairs are rare, so
   they are first counted by one number each, and only those that may be frequent are sent with both words;
2. each pair is the prefix of one part of the tree.  Prefixes are grouped until their occurrences fill a task's
   budget; one beyond the budget is split by the word that follows;
3. a scan sends every suffix, cut to the longest phrase and to frequent pairs, to its prefix's group, equal ones of a
   block as one row.  There the suffixes are sorted, which lays out the subtree; the count of a phrase is the
   total of the leaves below its node.

The scans know frequent words and pairs by a bit table of fixed size, whatever the vocabulary.  Now and then it lets a
rare one pass, which costs a little work and changes no result.  Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.llm.common import prepare, read_table, save_table, slices

UNKNOWN = "und"
LONGEST = 5
# Suffixes that one task sorts at a time.
TASK_BUDGET = 500_000
FILTER_BITS = 24
# Distinct words that a worker counts or remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\n" * 10 + b" ")  # ends of pieces, then white space in them
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _tokens(texts: list[str]) -> list[bytes]:
    """Lower-cased (A-Z) words of texts; a line end between pieces, and empty tokens to be ignored."""
    return "\n".join(texts).encode().lower().translate(_ENDS).replace(b"\n", b" \n ").split(b" ")


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[str]]]:
    languages = batch.column("lang").to_pylist()
    for first, texts in slices(batch.column("text")):
        grouped = defaultdict(list)
        for language, text in zip(languages[first:], texts):
            grouped[language].append(text)
        yield from grouped.items()


# --- words as numbers -----------------------------------------------------------------------


class _Symbols(dict):
    """64-bit hashes of words; 0 for an empty token and 1 for the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        value = self[word] = xxh64_intdigest(word, 13) if word not in (b"", b"\n") else len(word)
        return value


_symbols = _Symbols()


def _numbers(words: list[bytes]) -> np.ndarray:
    if len(_symbols) > REMEMBERED_WORDS:
        _symbols.clear()
    return np.fromiter(map(_symbols.__getitem__, words), np.uint64, len(words))


def _joined(language: str, *words: np.ndarray) -> np.ndarray:
    """One hash for a sequence of words in a language."""
    from xxhash import xxh64_intdigest

    value = np.uint64(xxh64_intdigest(language, 7))
    for word in words:
        value = (value ^ word) * _A
        value = (value ^ (value >> np.uint64(32))) * _B
    return value ^ (value >> np.uint64(29))


def _places(frequent: DataFrame) -> DataFrame:
    """The places (``at``) of rows (``lang``, ``words``) in a bit table."""

    @F.arrow_udf("int")
    def place(languages: pa.Array, words: pa.Array) -> pa.Array:
        found = np.zeros(len(words), dtype=np.int32)
        rows = np.array(words.to_pylist(), dtype=np.int64).view(np.uint64)
        names = np.array(languages.to_pylist(), dtype=object)
        for language in set(names.tolist()):
            own = names == language
            found[own] = (_joined(language, *rows[own].T) >> np.uint64(64 - FILTER_BITS)).astype(np.int32)
        return pa.array(found)

    return frequent.select(place("lang", "words").alias("at"))


def _bit_table(places: DataFrame) -> np.ndarray:
    """A table of 2 ** FILTER_BITS bits with those at ``places`` set."""
    packed = places.groupBy(F.shiftright("at", 5).alias("slot")).agg(F.bit_or(F.expr("shiftleft(1L, at & 31)")).alias("bits"))
    table = np.zeros(1 << (FILTER_BITS - 5), dtype=np.uint32)
    for slot, value in packed.collect():  # never more than the table has slots
        table[slot] = value
    return table


def _passes(table: np.ndarray, language: str, *words: np.ndarray) -> np.ndarray:
    at = _joined(language, *words) >> np.uint64(64 - FILTER_BITS)
    return (table[at >> np.uint64(5)] >> (at & np.uint64(31)).astype(np.uint32) & np.uint32(1)).astype(bool)


# --- the three scans ------------------------------------------------------------------------


def _word_counts(docs: DataFrame) -> DataFrame:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for language, words in counts.items():
                for token in (b"", b"\n"):
                    words.pop(token, None)
                columns = [pa.array([language] * len(words)), pa.array(words.keys(), pa.binary()).cast(pa.string()), pa.array(words.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])
            counts.clear()

        for batch in batches:
            for language, texts in _by_language(batch):
                counts[language].update(_tokens(texts))
            if sum(map(len, counts.values())) > REMEMBERED_WORDS:
                yield from rows()
        yield from rows()

    return docs.mapInArrow(counted, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _equal_rows(language: str, rows: np.ndarray) -> pa.RecordBatch:
    """Distinct rows of word numbers with their counts."""
    _, first, counts = np.unique(_joined(language, *rows.T), return_index=True, return_counts=True)
    flat = rows[first].view(np.int64).ravel()
    offsets = np.arange(0, len(flat) + 1, rows.shape[1], dtype=np.int32)
    columns = [pa.array([language] * len(first)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)), pa.array(counts)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "words", "n"])


def _neighbours(batch: pa.RecordBatch, word_table: np.ndarray) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """The first and second words of all neighbouring frequent words, for each language."""
    for language, texts in _by_language(batch):
        words = _numbers(_tokens(texts))
        words = words[words != 0]
        known = _passes(word_table, language, words) & (words != 1)
        at = np.flatnonzero(known[:-1] & known[1:])
        if len(at):
            yield language, words[at], words[at + 1]


def _likely_pairs(docs: DataFrame, word_table: np.ndarray, least: int) -> DataFrame:
    """The places in a bit table of all pairs that occur at least ``least`` times.  A pair is one number here, which takes
    half the room of its words."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, first, second in _neighbours(batch, word_table):
                pairs, counts = np.unique(_joined(language, first, second), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], ["pair", "n"])

    frequent = docs.mapInArrow(found, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return frequent.select(F.shiftrightunsigned("pair", 64 - FILTER_BITS).cast("int").alias("at"))


def _pairs(docs: DataFrame, word_table: np.ndarray, pair_table: np.ndarray) -> DataFrame:
    """Occurrences of neighbouring frequent words that pass ``pair_table``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, first, second in _neighbours(batch, word_table):
                likely = _passes(pair_table, language, first, second)
                if likely.any():
                    yield _equal_rows(language, np.stack([first[likely], second[likely]], axis=1))

    return docs.mapInArrow(found, "lang string, words array<long>, n long")


def _suffixes(docs: DataFrame, pair_table: np.ndarray, longest: int) -> DataFrame:
    """Suffixes of three to ``longest`` words that hold only frequent pairs, padded with zeros."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, texts in _by_language(batch):
                words = _numbers(_tokens(texts))
                words = np.append(words[words != 0], np.ones(longest, dtype=np.uint64))
                known = _passes(pair_table, language, words[:-1], words[1:]) & (words[:-1] != 1) & (words[1:] != 1)
                at = np.flatnonzero(known[:-1] & known[1:])
                if not len(at):
                    continue
                rows, going = np.zeros((len(at), longest), dtype=np.uint64), np.ones(len(at), dtype=bool)
                for depth in range(longest):
                    if depth:
                        going &= known[at + depth - 1]
                    rows[going, depth] = words[at[going] + depth]
                yield _equal_rows(language, rows)

    return docs.mapInArrow(found, "lang string, words array<long>, n long")


# --- subtrees -------------------------------------------------------------------------------


def _prefix_groups(pairs: DataFrame, budget: int) -> DataFrame:
    """The group of each prefix, and into how many parts its suffixes are split.

    Totals run inside shards of bounded size, so no task sees all prefixes."""
    shards = pairs.agg(F.ceil(F.sum("n") / (100 * budget))).first()[0] or 1
    in_shard = Window.partitionBy("shard").orderBy("lang", "words").rowsBetween(Window.unboundedPreceding, 0)
    return pairs.select("lang", "words", "n", F.pmod(F.xxhash64("lang", "words"), F.lit(shards)).alias("shard")).select(
        "lang", F.col("words").alias("prefix"), "shard", F.floor(F.sum("n").over(in_shard) / budget).alias("part"),
        F.ceil(F.col("n") / budget).alias("splits"),
    )


def _subtree_counts(suffixes: DataFrame, groups: DataFrame, least: int) -> DataFrame:
    """Phrases of three words and more that occur at least ``least`` times."""

    def subtree(rows: pa.Table) -> pa.Table:
        names, languages = np.unique(np.array(rows.column("lang").to_pylist(), dtype=object), return_inverse=True)
        flat = rows.column("words").combine_chunks()
        words = flat.flatten().to_numpy().reshape(len(flat), -1)
        order = np.lexsort([*words.T[::-1], languages])
        words, languages, n = words[order], languages[order], rows.column("n").to_numpy()[order]
        starts_node = np.append(True, languages[1:] != languages[:-1])
        found = []
        for depth in range(words.shape[1]):
            starts_node[1:] |= words[1:, depth] != words[:-1, depth]
            if depth < 2:
                continue
            nodes = np.flatnonzero(starts_node)
            totals = np.add.reduceat(n, nodes)
            kept = (totals >= least) & (words[nodes, depth] != 0)
            found += [(names[languages[i]], words[i, : depth + 1].tolist(), t) for i, t in zip(nodes[kept], totals[kept].tolist())]
        columns = zip(*found) if found else ([], [], [])
        types = (pa.string(), pa.list_(pa.int64()), pa.int64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["lang", "words", "n"])

    placed = suffixes.withColumn("prefix", F.slice("words", 1, 2)).join(groups, ["lang", "prefix"])
    split = F.pmod(F.xxhash64(F.col("words")[2]), "splits").alias("split")
    return placed.select("lang", "words", "n", "shard", "part", F.when(F.col("splits") > 1, F.struct("prefix", split)).alias("split")).groupBy(
        "shard", "part", "split"
    ).applyInArrow(subtree, "lang string, words array<long>, n long")


def phrase_counts(docs: DataFrame, least: int = 100, longest: int = LONGEST, budget: int = TASK_BUDGET) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(phrases, words, totals): ``lang``, ``words`` (as numbers) and ``n`` of every phrase of up to ``longest`` words that
    occurs at least ``least`` times; ``lang``, ``word`` and its number ``symbol`` of the frequent words; and the number
    of all words of each ``lang``."""
    prepare(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")

    @F.arrow_udf("long")
    def symbol(words: pa.Array) -> pa.Array:
        return pa.array(_numbers([w.encode() for w in words.to_pylist()]).view(np.int64))

    counted = save_table(_word_counts(docs), "phrase-words")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    words = save_table(counted.where(F.col("n") >= least).withColumn("symbol", symbol("word")), "phrase-vocabulary")
    singles = words.select("lang", F.array("symbol").alias("words"), "n")
    word_table = _bit_table(_places(singles))
    likely = _bit_table(_likely_pairs(docs, word_table, least))
    pairs = _pairs(docs, word_table, likely).groupBy("lang", "words").agg(F.sum("n").alias("n"))
    pairs = save_table(pairs.where(F.col("n") >= least), "phrase-pairs")
    suffixes = _suffixes(docs, _bit_table(_places(pairs)), longest)
    longer = _subtree_counts(suffixes, _prefix_groups(pairs, budget), least)
    return save_table(singles.union(pairs).union(longer), "phrase-counts"), words, totals


# --- scores ---------------------------------------------------------------------------------


def collocations(docs: DataFrame, least: int = 100, longest: int = LONGEST, first: int = 2000, budget: int = TASK_BUDGET) -> DataFrame:
    """The ``first`` phrases of each language by how much more often they occur than their parts would by chance.

    A phrase of two to ``longest`` words lies inside a piece of text without ``.,;:!?`` or a line end, and occurs at least
    ``least`` times (``a``, overlaps included).  Cut in two, its parts occur ``l`` and ``r`` times among the language's
    ``n`` words; ``score`` is the whole part of 1000 a n / (l r) at the cut where that is lowest.  A phrase that only occurs
    inside one longer phrase is left out.  Equal scores are ordered by ``a``, then by the phrase.

    NULL texts are empty, a NULL ``lang`` is ``und``; repeated rows count each.  Other columns are not used."""
    phrases, words, totals = phrase_counts(docs, least, longest, budget)
    candidates = phrases.where(F.size("words") > 1)
    size = F.size("words")
    cuts = candidates.select("lang", "words", "n", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "words", F.col("n").alias("a"), "k", F.slice("words", F.lit(1), F.col("k")).alias("left"),
        F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right"),
    )
    left = phrases.select("lang", F.col("words").alias("left"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("words").alias("right"), F.col("n").alias("r"))
    parted = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
    exact = "(CAST(1000 * CAST(a AS DECIMAL(18, 0)) AS DECIMAL(19, 0)) * CAST(total AS DECIMAL(19, 0))) DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))"
    lowest = F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r", F.col("total").alias("n"))).alias("cut")
    scored = parted.groupBy("lang", "words", "a").agg(lowest)

    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), s -> transform(sequence(1, size(words) - s + 1), i -> slice(words, i, s))))"
    )
    inside = candidates.where(size > 2).select("lang", F.explode(inner).alias("words"), "n")
    around = inside.groupBy("lang", "words").agg(F.max("n").alias("_longer"))
    kept = save_table(
        scored.join(around, ["lang", "words"], "left").where("_longer IS NULL OR _longer < a").drop("_longer"), "phrase-scores"
    )
    spelled = kept.select("lang", "words", F.posexplode("words").alias("at", "symbol")).join(words.select("lang", "symbol", "word"), ["lang", "symbol"])
    texts = spelled.groupBy("lang", "words").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("_spelled"))
    named = kept.join(texts, ["lang", "words"]).select("lang", F.array_join("_spelled.word", " ").alias("phrase"), "a", "cut.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= first)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language of ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
