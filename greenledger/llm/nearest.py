"""Exact search for the vectors with the highest inner products, by branch and bound over columns.

Vectors become whole numbers and are laid out by dimension. Products with a group of similar queries are summed up
a few dimensions at a time. After each step, what the rest can add at most is known from the lengths of the
remaining parts, and vectors that cannot reach the current top of any query of the group are left out of its next steps.

Queries are taken in blocks of a fixed size, and the vectors are read once for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenledger.llm.vectors import exact, first_of_each, group_by_direction, usable_vectors, whole_numbers
from greenledger.session import store

#: Queries that the driver and every task hold at once.
QUERY_BLOCK = 8192
VECTORS_AT_ONCE = 2048
STEPS = 4

_RESULT = "query_id long, rank int, vec_id long, score long"


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query, the `k` other rows of `vectors` (vec_id, embedding) with the highest inner products.

    Components count as floor(256 * x). Ties go to the smaller vec_id. Vectors that are null, or hold a null
    or non-finite component, take no part, nor do rows without vec_id; missing components of shorter vectors
    count as 0. Rows with the same vec_id never match each other.

    Returns query_id, rank (from 1), vec_id and score; a query with fewer than `k` others gets them all.
    """
    usable = usable_vectors(vectors)
    queries = usable.where(is_query)
    blocks = -(-queries.count() // QUERY_BLOCK)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = usable.sparkSession.createDataFrame([], _RESULT)
    for block in range(blocks):
        groups = QueryGroups(queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow())
        near = usable.mapInArrow(lambda batches, groups=groups: _search(batches, groups, k), "query_id long, vec_id long, score long")
        # Stored, so that the next block can take this one's place.
        found = found.union(store(near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                                  .select("query_id", "rank", "vec_id", "score"), "nearest"))
    return found


class QueryGroups:
    """The queries of a block, grouped by direction."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids, self.vectors = rows["vec_id"].to_numpy(), whole_numbers(rows["embedding"])
        group = group_by_direction(self.vectors)[0]
        self.rows = [np.flatnonzero(group == g) for g in range(group.max(initial=-1) + 1)]
        self.cuts = np.linspace(0, self.vectors.shape[1], STEPS + 1).astype(int)
        self.rests = lengths_after(self.vectors, self.cuts)


def lengths_after(vectors: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """For each vector, the length of what lies behind each cut."""
    return np.stack([np.sqrt((vectors[:, cut:] ** 2).sum(axis=1)) for cut in cuts], axis=1)


def _search(batches: Iterator[pa.RecordBatch], queries: QueryGroups, k: int) -> Iterator[pa.RecordBatch]:
    """The best `k` rows of a partition for every query."""
    best = [np.empty((0, 3), dtype=np.int64) for _ in queries.rows]  # query row, vec_id, score
    least = np.full(len(queries.ids), -np.inf)  # what a score must reach
    for batch in batches:
        for at in range(0, len(batch), VECTORS_AT_ONCE):
            part = batch.slice(at, VECTORS_AT_ONCE)
            ids, vectors = part["vec_id"].to_numpy(), whole_numbers(part["embedding"], queries.vectors.shape[1])
            wanted, vectors_exact = exact(queries.vectors, vectors)
            by_dimension, rests = np.ascontiguousarray(vectors_exact.T), lengths_after(vectors, queries.cuts)
            for group, rows in enumerate(queries.rows):
                alive, sums = _reaching(wanted[rows], queries.rests[rows], by_dimension, rests, queries.cuts, least[rows])
                fits = (sums >= least[rows][:, None]) & (queries.ids[rows][:, None] != ids[alive])
                if len(alive) > k:  # the best k of each query, and ties with the last
                    held = np.where(fits, sums, -np.inf)
                    fits &= held >= np.partition(held, -k, axis=1)[:, -k, None]
                row, column = np.nonzero(fits)
                new = np.stack([rows[row], ids[alive[column]], sums[row, column].astype(np.int64)], axis=1)
                best[group] = first_of_each(np.concatenate([best[group], new]), k, least)
    row, vec, score = np.concatenate([*best, np.empty((0, 3), dtype=np.int64)]).T
    yield pa.RecordBatch.from_pydict({"query_id": pa.array(queries.ids[row], type=pa.int64()), "vec_id": pa.array(vec), "score": pa.array(score)})


def _reaching(queries: np.ndarray, query_rests: np.ndarray, by_dimension: np.ndarray, rests: np.ndarray, cuts: np.ndarray,
              least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors that may reach the `least` of some query of a group, and their products with all of its queries."""
    alive = np.arange(by_dimension.shape[1])
    sums = np.zeros((len(queries), len(alive)), dtype=queries.dtype)
    for step, (start, end) in enumerate(zip(cuts, cuts[1:]), 1):
        sums += queries[:, start:end] @ by_dimension[start:end, alive]
        most = sums + np.outer(query_rests[:, step], rests[alive, step]) * (1 + 1e-9) + 1
        stay = (most >= least[:, None]).any(axis=0)
        alive, sums = alive[stay], sums[:, stay]
    return alive, sums
