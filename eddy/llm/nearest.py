"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code of 64 bits is cut into segments, and each segment has an index of its values.  If
two codes differ in fewer than ``segments * (r + 1)`` bits, some segment differs in at most
``r`` bits.  A search therefore looks up all segment values within radius 0, then 1, and so
on, and stops once the distance of the k-th verified neighbour is covered by the radius.
When the next radius has more values than there are codes, the rest is compared directly.

The rows stay where they are: the queries are sent to them in blocks of bounded size, and
each partition returns its best ``k`` for each query.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.session import materialize

BITS = 64
#: Queries that are sent to all partitions at a time.
BLOCK_QUERIES = 50_000


def vector_mean(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Mean of all vectors; every partition sends one sum."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(dimensions), 0
        for batch in batches:
            values = as_matrix(batch.column("vector"), dimensions)
            total, rows = total + values.sum(0), rows + len(values)
        yield pa.RecordBatch.from_pydict({"at": np.arange(dimensions + 1), "total": np.append(total, rows)})

    sums = vectors.select("vector").mapInArrow(add, "at long, total double").groupBy("at").agg(F.sum("total").alias("total"))
    found = dict(sums.collect())
    return np.array([found.get(i, 0.0) for i in range(dimensions)]) / max(1.0, found.get(dimensions, 0.0))


def as_matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def binary_codes(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, code)``: signs of 64 fixed random projections of the centred vectors.

    Rows without an id, and vectors that are null, hold a null or differ from the most
    common length, get no code.
    """
    vectors = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x)))
    common = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    dimensions = common["size"] if common else 1
    vectors = vectors.where(F.size("vector") == max(1, dimensions))
    centre = vector_mean(vectors, dimensions)
    directions = np.random.default_rng(0).normal(size=(dimensions, BITS))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = (as_matrix(batch.column("vector"), dimensions) - centre) @ directions > 0
            codes = np.packbits(signs, axis=1, bitorder="little").view("<i8").ravel()
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(codes)], ["id", "code"])

    return vectors.mapInArrow(code, "id long, code long")


class CodeIndex:
    """Finds the ``k`` nearest of some codes; equal codes are held once, with their first ids."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, k: int):
        order = np.lexsort((ids, codes))
        self.ids, self.k = ids[order], k
        self.codes, self.first, self.copies = np.unique(codes[order], return_index=True, return_counts=True)
        self.width = int(min(16, max(4, np.log2(len(self.codes) + 1))))
        self.shifts = range(0, BITS, self.width)
        self.tables = []
        for shift in self.shifts:
            values = self._segment(self.codes, shift)
            by_value = np.argsort(values, kind="stable")
            self.tables.append((by_value, np.searchsorted(values[by_value], np.arange((1 << self.width) + 1))))

    def _segment(self, codes: np.ndarray, shift: int) -> np.ndarray:
        return (codes >> np.uint64(shift) & np.uint64((1 << self.width) - 1)).astype(np.int64)

    def search(self, code: np.uint64) -> list[tuple[int, int]]:
        """The nearest ``(distance, id)``, ties by id."""
        distance = np.full(len(self.codes), BITS + 1)
        for radius in range(self.width + 1):
            masks = _masks(self.width, radius)
            everything = len(masks) * len(self.tables) > len(self.codes)
            if everything:
                distance = np.bitwise_count(self.codes ^ code).astype(int)
            else:
                for shift, (by_value, starts) in zip(self.shifts, self.tables, strict=True):
                    for value in (int(self._segment(code, shift)) ^ masks).tolist():
                        near = by_value[starts[value]:starts[value + 1]]
                        distance[near] = np.bitwise_count(self.codes[near] ^ code)
            found = np.flatnonzero(distance <= (BITS if everything else len(self.tables) * (radius + 1) - 1))
            if everything or self.copies[found].sum() >= self.k:
                break
        found = found[np.argsort(distance[found], kind="stable")]
        enough = int(np.searchsorted(np.cumsum(self.copies[found]), self.k)) if len(found) else 0
        found = found[distance[found] <= distance[found[min(enough, len(found) - 1)]]] if len(found) else found
        return sorted((int(distance[i]), int(x)) for i in found
                      for x in self.ids[self.first[i]:self.first[i] + min(self.k, self.copies[i])])[:self.k]


def _masks(width: int, radius: int) -> np.ndarray:
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(width), radius)], np.int64)


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, neighbour_id, distance)``: the ``k`` nearest codes of each query.

    Both tables have ``(id, code)``.  A query finds itself if it is among the codes.  Ties
    go to the smaller id, repeated rows count as often as they occur, and fewer than ``k``
    codes give fewer neighbours.
    """
    spark = codes.sparkSession
    schema = "query_id long, distance int, neighbour_id long"
    found = spark.createDataFrame([], schema)
    rows = queries.toLocalIterator()
    while block := [tuple(r) for _, r in zip(range(BLOCK_QUERIES), rows)]:
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            parts = [(b.column("id").to_numpy(), b.column("code").to_numpy()) for b in batches if b.num_rows]
            if not parts:
                return
            ids, own = (np.concatenate(x) for x in zip(*parts, strict=True))
            index = CodeIndex(ids, own.view(np.uint64), k)
            for i in range(0, len(shared.value), 5_000):
                hits = [(query, *hit) for query, code in shared.value[i:i + 5_000]
                        for hit in index.search(np.int64(code).view(np.uint64))]
                query, distance, neighbour = zip(*hits, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(distance, pa.int32()), pa.array(neighbour)],
                                                 ["query_id", "distance", "neighbour_id"])

        found = found.unionByName(codes.select("id", "code").mapInArrow(search, schema))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "neighbour_id", "distance")


def nearest_vectors(rows: DataFrame, every: int = 100, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest codes of every row whose id is divisible by ``every``, among all rows."""
    codes = materialize(binary_codes(rows, id_col, vector_col), rows.sparkSession, "binary-codes")
    return nearest_codes(codes.where(F.col("id") % every == 0).dropDuplicates(["id"]), codes, k)
