"""Exact nearest vectors by inner product.

Queries are dealt into shares and vectors into groups, and one task compares each share with each group: it holds its
queries and takes the vectors as they come, longest first.  Nothing of either passes through the driver.  All vectors
are rotated onto the principal axes of the whole table, so that the first few coordinates carry most of a product.  What the others can add is bounded by the product of
the remaining lengths (Cauchy-Schwarz).  Only vectors whose bound reaches the query's best scores so far are
multiplied out, in whole numbers, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.llm.common import read_table, save_table, shuffle_partitions

SCALE = 1024
QUERIES_PER_TASK = 16_384
VECTORS_PER_TASK = 131_072
_STEP = 1024  # vectors that are compared before the thresholds are raised, and queries that are compared at once


def whole_numbers(embedding: Column) -> Column:
    """Each component as ``floor(1024 * x)``; NULL if the vector or a component is NULL, NaN or infinite."""
    wide = F.transform(embedding, lambda x: x.cast("double"))
    bad = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(F.coalesce(~bad, F.lit(False)) & (F.size(embedding) > 0), F.transform(wide, lambda x: F.floor(x * SCALE)))


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def _principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthogonal axes of the table, most weight first, from the products of all its columns."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch.column("v")).astype(np.float64)
            total += x.T @ x
        at = np.arange(width * width, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], names=["at", "product"])

    sums = vectors.select("v").mapInArrow(products, "at int, product double").groupBy("at").agg(F.sum("product").alias("p"))
    table = np.zeros(width * width)
    for row in sums.collect():  # width * width numbers
        table[row["at"]] = row["p"]
    return np.linalg.eigh(table.reshape(width, width))[1][:, ::-1]


def _dealt(vectors: DataFrame, shares: int, groups: int) -> DataFrame:
    """The queries in ``shares`` and the vectors in ``groups``: one partition for each pair of them, the queries first,
    then the vectors, longest first."""
    # Rows are numbered as they are read, so that copies of a vector are spread as well.
    drawn = vectors.withColumn("_drawn", F.xxhash64(F.monotonically_increasing_id()))

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = drawn.where("_query").select("*", F.pmod("_drawn", F.lit(shares)).alias("share"), each(groups).alias("group"))
    others = drawn.select("*", each(shares).alias("share"), F.pmod("_drawn", F.lit(groups)).alias("group"))
    both = queries.withColumn("_query", F.lit(True)).unionByName(others.withColumn("_query", F.lit(False)))
    dealt = both.repartitionById(shares * groups, (F.col("share") * groups + F.col("group")).cast("int"))
    return dealt.sortWithinPartitions(F.desc("_query"), F.desc("weight"), "id").select("_query", "id", "v")


def best_partners(
    query_ids: np.ndarray, queries: np.ndarray, vectors: Iterator[tuple[np.ndarray, np.ndarray]], axes: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """For each query the rows (query id, vector id, score) of its ``k`` best vectors, itself left out; ties go to the
    smaller id.  ``vectors`` gives ids and vectors in pieces, longest first."""
    head = max(1, queries.shape[1] // 4)

    def bounding(m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors whose product is never below that of the given ones, and the lengths of these."""
        turned = m @ axes
        rest = np.sqrt((turned[:, head:] ** 2).sum(axis=1, keepdims=True))
        return np.hstack([turned[:, :head], rest]), np.sqrt((m.astype(np.float64) ** 2).sum(axis=1))

    q, q_norm = bounding(queries)
    least = np.full(len(queries), -np.inf)
    best: list[np.ndarray] = [np.empty((0, 2), dtype=np.int64)] * len(queries)
    for ids, some in vectors:
        x, x_norm = bounding(some)
        slack = 1e-9 * q_norm * x_norm[0] + 1e-6  # rounding of the rotated products
        open_ = np.flatnonzero(q_norm * x_norm[0] + slack >= least)  # the others are done: what follows is shorter still
        for at in range(0, len(open_), _STEP):
            block = open_[at : at + _STEP]
            reaches = q[block] @ x.T >= (least - slack)[block, None]
            for row in np.flatnonzero(reaches.any(axis=1)):
                i, near = block[row], np.flatnonzero(reaches[row])
                near = near[ids[near] != query_ids[i]]
                if len(near):
                    found = np.concatenate([best[i], np.stack([-(some[near] @ queries[i]), ids[near]], axis=1)])
                    best[i] = found[np.lexsort((found[:, 1], found[:, 0]))[:k]]
                    if len(best[i]) == k:
                        least[i] = -best[i][-1, 0]
    for n, found in zip(query_ids, best):
        yield np.stack([np.full(len(found), n), found[:, 1], -found[:, 0]], axis=1)


def _compared(vectors: DataFrame, shares: int, groups: int, axes: np.ndarray, k: int) -> DataFrame:
    """The best vectors of each group for each query."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
        for batch in batches:
            n = pc.sum(batch.column("_query")).as_py() or 0  # queries come first
            for is_query, part in ((True, batch.slice(0, n)), (False, batch.slice(n))):
                for at in range(0, part.num_rows, _STEP):
                    piece = part.slice(at, _STEP)
                    yield is_query, piece.column("id").to_numpy(), _matrix(piece.column("v"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for is_query, same in groupby(pieces(batches), key=lambda piece: piece[0]):
            if is_query:
                held = [piece[1:] for piece in same]
            elif held:
                ids, queries = (np.concatenate(c) for c in zip(*held))
                found = best_partners(ids, queries, (piece[1:] for piece in same), axes, k)
                while rows := list(islice(found, _STEP)):
                    columns = np.concatenate(rows).T.copy()
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "id", "score"])

    return _dealt(vectors, shares, groups).mapInArrow(compare, "query_id long, id long, score long")


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` best partners of each query among all other vectors.

    ``vectors`` has ``id`` (a whole number) and ``v`` (whole-number components); ``is_query`` is a condition on
    them.  Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``; fewer ranks if there are fewer vectors.
    Vectors that are NULL take no part, and only vectors of equal width are compared.  Rows that repeat an id
    count as vectors of their own, but never as partners of that id."""
    spark = vectors.sparkSession
    weight = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    usable = vectors.where("v IS NOT NULL AND id IS NOT NULL").select(F.col("id").cast("long").alias("id"), "v")
    stored = save_table(usable.withColumns({"weight": weight, "_query": is_query}), "search-vectors")
    results = None
    for row in stored.groupBy(F.size("v").alias("width")).agg(F.count(F.lit(1)).alias("n"), F.count_if("_query").alias("q")).collect():
        if not row.q:
            continue
        same = stored.where(F.size("v") == row.width)
        axes = _principal_axes(same, row.width)
        groups = max(-(-row.n // VECTORS_PER_TASK), min(shuffle_partitions(spark), -(-row.n // (8 * _STEP))))
        found = _compared(same, -(-row.q // QUERIES_PER_TASK), groups, axes, k)
        results = found if results is None else results.union(found)
    if results is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings with the largest inner product for every hundredth embedding."""
    rows = read_table(spark, folder, "embeddings")
    vectors = rows.select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding")).alias("v"))
    return nearest(vectors, F.col("id") % 100 == 0).withColumnRenamed("id", "vec_id")
