"""Approximate nearest neighbours by inner product, with a forest of hash prefixes.

Every tree gives a vector a long string of bits, the sides of random
hyperplanes it lies on, and keeps the strings of a shard in a sorted array. A
query descends to the longest prefix that it shares with some string, then
ascends in all trees at once, one bit a step, until the vectors that share the
prefixes are enough candidates. Their exact inner products rank them.

The index is built and searched shard by shard, where a shard is one Arrow
batch, and queries come in bounded blocks, so memory does not grow with either.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PAIRS = 1 << 21


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``(vec_id, vector)`` in double precision, without vectors that are null or zero or hold a null, NaN or infinity.

    Vectors of another length than most, and rows without an id, are left out too.
    """
    vector = F.col(embedding).cast("array<double>")
    found = (vectors.select(F.col(vec_id).cast("long").alias("vec_id"), vector.alias("vector"))
             .where(F.col("vec_id").isNotNull()
                    & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                    & F.exists("vector", lambda x: x != 0)))
    usual = found.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.where(F.size("vector") == (usual["n"] if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class Forest:
    """The hyperplanes of ``trees`` trees with strings of ``bits`` bits.

    ``longest`` is the largest norm of all vectors. One more coordinate fills
    each vector up to it, so that near in angle means a large inner product.
    """

    planes: np.ndarray
    trees: int
    bits: int
    longest: float

    @classmethod
    def plant(cls, dimensions: int, longest: float, trees: int, bits: int, seed: int = 11) -> Forest:
        planes = np.random.default_rng(seed).standard_normal((dimensions + 1, trees * bits))
        return cls(planes, trees, bits, longest)

    def strings(self, vectors: np.ndarray, filled: bool) -> np.ndarray:
        """The string of each vector in each tree, as numbers ``(trees, vectors)``."""
        sides = vectors @ self.planes[:-1]
        if filled:
            rest = np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(1), 0))
            sides += rest[:, None] * self.planes[-1]
        sides = (sides > 0).reshape(len(vectors), self.trees, self.bits)
        return (sides @ (1 << np.arange(self.bits)[::-1])).T

    def candidates(self, own: np.ndarray, asked: np.ndarray, least: float) -> np.ndarray:
        """Which of a shard's vectors each query meets, as ``(queries, vectors)``.

        ``own`` and ``asked`` are the strings of the vectors and the queries.
        """
        order = own.argsort(axis=1)
        arrays = np.take_along_axis(own, order, 1)
        low = np.zeros(asked.shape, np.int64)
        high = np.zeros(asked.shape, np.int64)
        open_ = np.ones(asked.shape[1], bool)
        for rest in range(self.bits + 1):
            prefixes = asked[:, open_] >> rest
            low[:, open_] = [np.searchsorted(a, p << rest) for a, p in zip(arrays, prefixes)]
            high[:, open_] = [np.searchsorted(a, (p + 1) << rest) for a, p in zip(arrays, prefixes)]
            open_ = (high - low).sum(0) < least
            if not open_.any():
                break
        met = np.zeros((asked.shape[1], own.shape[1]), bool)
        places = np.arange(own.shape[1])
        for tree in range(self.trees):
            inside = (places >= low[tree][:, None]) & (places < high[tree][:, None])
            met[:, order[tree]] |= inside
        return met


def _best(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rough: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact scores of the ``k`` best; ``rough`` scores may be off in their last digits."""
    at = np.flatnonzero(rough > -np.inf)
    if len(at) > k:
        bound = np.partition(rough[at], len(at) - k)[len(at) - k]
        at = at[rough[at] >= bound - 1e-9 * max(1.0, abs(bound))]
    scores = (vectors[at] * query).sum(axis=1)
    first = np.lexsort((ids[at], -scores))[:k]
    return ids[at][first], scores[first]


def _search(forest: Forest, block, k: int, share: float):
    """Finds the ``k`` best candidates of each shard for the queries in a shared ``block`` of ids and vectors."""

    def search(shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = block.value
        strings = forest.strings(queries, filled=False)
        for shard in shards:
            if not len(shard):
                continue
            ids, vectors = shard.column(0).to_numpy(), _matrix(shard.column(1))
            own = forest.strings(vectors, filled=True)
            step = max(1, _PAIRS // len(ids))
            found = []
            for at in range(0, len(query_ids), step):
                part = slice(at, at + step)
                # So many matches over all trees mean more than k different vectors, or the whole shard.
                least = max(share * len(ids), forest.trees * min(k + 1, len(ids)))
                met = forest.candidates(own, strings[:, part], least)
                met &= ids != query_ids[part, None]
                # One product of the whole block is cheaper than gathering the candidates of each query.
                rough = np.where(met, queries[part] @ vectors.T, -np.inf)
                for query_id, query, row in zip(query_ids[part], queries[part], rough):
                    near, scores = _best(query, vectors, ids, row, k)
                    found.append((np.full(len(near), query_id), near, scores))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                             ["query_id", "vec_id", "score"])

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 16, bits: int = 24,
            share: float = 1.2, block: int = 20_000) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors found with the largest inner product, for each query.

    ``vectors`` and ``queries`` have ``(vec_id, vector)`` as ``usable_vectors``
    returns them; a query is not its own neighbour. ``share`` says how many
    prefix matches, summed over the trees, end the ascent, as a multiple of the
    shard's vectors; at least ``k`` vectors are met where there are so many.
    Equal scores go to the smaller id.
    """
    spark = vectors.sparkSession
    stats = vectors.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).alias("longest"),
                        F.max(F.size("vector")).alias("n")).first()
    forest = Forest.plant(stats["n"] or 0, stats["longest"] or 0.0, trees, bits)
    blocks = max(1, -(-queries.count() // block))
    found = []
    for number in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        if len(rows):
            asked = (rows["vec_id"].to_numpy(), _matrix(rows["vector"].combine_chunks()))
            found.append(vectors.mapInArrow(_search(forest, spark.sparkContext.broadcast(asked), k, share),
                                            "query_id long, vec_id long, score double"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
