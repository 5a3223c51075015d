"""Exact search for the largest inner products, with buckets of similar length.

An inner product is at most the product of the two lengths. Vectors are sorted by
length into buckets; the score a query has to beat, divided by its own length
and the bucket's greatest, is the cosine that a vector of the bucket must reach.
Above 1 the bucket is skipped. A high cosine confines single coordinates to narrow
ranges, which leaves few vectors to verify; under a low one the length alone decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# From this cosine on, ranges of single coordinates are selective enough to test.
COORDINATE_COSINE = 0.8
FOCUS = 3
FOUND = "query_id long, vec_id long, score long"


def integer_vector(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null unless every component is a finite number."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


@dataclass
class Queries:
    """A block of queries of one dimension; ``least`` is the score each one has to reach."""

    ids: np.ndarray
    vectors: np.ndarray
    least: np.ndarray

    def __post_init__(self):
        self.lengths = np.sqrt((self.vectors.astype(float) ** 2).sum(axis=1))


def products(queries: np.ndarray, vectors: np.ndarray, bound: float) -> np.ndarray:
    """Exact integer inner products; ``bound`` is a limit on their size.

    Double arithmetic is exact below 2**53; larger ones use Python's integers and end at the range of a long.
    """
    if bound < 2 ** 53:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    exact = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact, -2 ** 63, 2 ** 63 - 1).astype(np.int64)


class TopK:
    """The best ``k`` scores per query seen so far, ties to the smaller id."""

    def __init__(self, queries: Queries, k: int):
        self.queries, self.k = queries, k
        self.least = queries.least.copy()
        self.rows: list[list[tuple[int, int]]] = [[] for _ in queries.ids]

    def add_bucket(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare all queries with one bucket."""
        own = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        greatest = float(own.max(initial=0.0))
        reach = self.queries.lengths * greatest
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(reach > 0, self.least / np.maximum(reach, 1e-300), np.where(self.least > 0, 2.0, -1.0))
        open_queries = np.flatnonzero(cosine <= 1 + 1e-9)
        narrow = cosine[open_queries] >= COORDINATE_COSINE
        bound = float(reach.max(initial=0.0)) * 2
        for start in range(0, int((~narrow).sum()), 256):
            chosen = open_queries[~narrow][start:start + 256]
            scores = products(self.queries.vectors[chosen], vectors, bound)
            hits = scores >= self.least[chosen, None]
            for row in np.flatnonzero(hits.any(axis=1)):
                self._add(chosen[row], ids[hits[row]], scores[row][hits[row]])
        unit = vectors / np.maximum(own, 1e-300)[:, None]
        for query in open_queries[narrow]:
            near = self._within_ranges(unit, self.queries.vectors[query] / self.queries.lengths[query], cosine[query])
            if len(near):
                scores = products(self.queries.vectors[query:query + 1], vectors[near], bound)[0]
                self._add(query, ids[near], scores)

    @staticmethod
    def _within_ranges(unit: np.ndarray, query: np.ndarray, cosine: float) -> np.ndarray:
        """Vectors whose largest query coordinates lie where the cosine can still be reached."""
        near = np.arange(len(unit))
        cosine = min(cosine, 1.0)
        for axis in np.argsort(-np.abs(query))[:FOCUS]:
            spread = np.sqrt(max(0.0, (1 - cosine ** 2) * (1 - query[axis] ** 2))) + 1e-6
            near = near[np.abs(unit[near, axis] - cosine * query[axis]) <= spread] if query[axis] ** 2 < cosine ** 2 \
                else near[unit[near, axis] * np.sign(query[axis]) >= cosine * abs(query[axis]) - spread]
        return near

    def _add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        others = ids != self.queries.ids[query]
        ids, scores = ids[others], scores[others]
        best = np.lexsort((ids, -scores))[:self.k]
        merged = sorted([*self.rows[query], *zip((-scores[best]).tolist(), ids[best].tolist())])[:self.k]
        self.rows[query] = merged
        if len(merged) == self.k:
            self.least[query] = max(self.least[query], -merged[-1][0])

    def batch(self) -> pa.RecordBatch:
        found = [(int(q), i, -s) for q, rows in zip(self.queries.ids, self.rows) for s, i in rows]
        columns = zip(*found) if found else [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          names=["query_id", "vec_id", "score"])


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _blocks(queries: DataFrame, dimension: int, block: int) -> Iterator[Queries]:
    """The queries of one dimension, streamed to the driver in blocks of bounded size."""
    ids, vectors = [], []
    rows = queries.where(F.size("vector") == dimension).dropDuplicates(["vec_id"])
    for vec_id, vector in rows.toLocalIterator():
        ids.append(vec_id)
        vectors.append(vector)
        if len(ids) == block:
            yield Queries(np.array(ids), np.array(vectors), np.full(block, -2.0 ** 63))
            ids, vectors = [], []
    if ids:
        yield Queries(np.array(ids), np.array(vectors), np.full(len(ids), -2.0 ** 63))


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, block: int = 4096,
                 first_look: int = 4096) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest integer inner products of each query.

    ``vectors`` holds ``vec_id`` and ``embedding``. Rows with a null id, and vectors
    that are null, empty or hold a null or non-finite component, take no part. Vectors
    are compared within their dimension. Every row but the query's own is a
    candidate; ties go to the smaller id, and fewer than ``k`` rows are all returned.

    Queries are sent out in blocks, each compared with all rows. The
    ``first_look`` longest vectors set the score to beat, which then rules out buckets.
    """
    spark = vectors.sparkSession
    rows = (vectors.where("vec_id is not null").select("vec_id", "embedding", is_query.alias("is_query"))
            .withColumn("vector", integer_vector(F.col("embedding"), scale)).where(F.size("vector") > 0)
            .select(F.col("vec_id").cast("long"), "vector", "is_query"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x.cast("double")))
    found = spark.createDataFrame([], FOUND)
    for (dimension,) in rows.select(F.size("vector")).distinct().collect():
        same = rows.where(F.size("vector") == dimension).select("vec_id", "vector", length.alias("length"))
        longest = same.orderBy(F.desc("length"), "vec_id").limit(first_look).toArrow()
        longest_ids = longest["vec_id"].to_numpy()
        longest_vectors = _matrix(longest["vector"].combine_chunks())
        ranked = same.repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"))
        for queries in _blocks(rows.where("is_query").select("vec_id", "vector"), dimension, block):
            first = TopK(queries, k)
            first.add_bucket(longest_ids, longest_vectors)
            queries.least = first.least
            shared = spark.sparkContext.broadcast(queries)

            def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
                best = TopK(shared.value, k)
                for batch in batches:
                    if batch.num_rows:
                        best.add_bucket(batch["vec_id"].to_numpy(), _matrix(batch["vector"]))
                yield best.batch()

            found = found.unionByName(ranked.select("vec_id", "vector").mapInArrow(search, FOUND))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top_products_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    return top_products(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
