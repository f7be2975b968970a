"""Vectors of whole numbers, and groups of vectors that point the same way."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256


def usable_vectors(vectors: DataFrame, *columns: str) -> DataFrame:
    """vec_id, embedding (doubles) and `columns` of the rows that have a vec_id and a vector of finite numbers."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where("vec_id is not null and embedding is not null").where(F.forall("embedding", number)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), *columns)


def whole_numbers(vectors: pa.Array, size: int | None = None) -> np.ndarray:
    """Vectors as rows of floor(256 * x), cut or filled up with zeros to `size` or to the longest."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    longest = int(lengths.max(initial=0))
    out = np.zeros((len(vectors), max(longest, size or 0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False))
    return out if size is None else out[:, :size]


def exact(*matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices in a type in which their inner products are exact: doubles, or slower whole numbers where needed."""
    most = np.prod([np.abs(m).max(initial=0) for m in matrices]) * matrices[0].shape[1]
    return [*matrices] if most < 2**53 else [m.astype(np.int64) for m in matrices]


def group_by_direction(vectors: np.ndarray, rounds: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """About sqrt(n) groups of n vectors: the group of each, and each group's direction and widest angle to a member."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit = vectors / np.where(lengths > 0, lengths, 1)
    centres = unit[:: max(1, int(len(unit) ** 0.5))]
    for _ in range(rounds):
        group = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, group, unit)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.where(size > 0, size, 1), centres)
    widest = np.zeros(len(centres))
    np.maximum.at(widest, group, np.arccos(np.clip((unit * centres[group]).sum(axis=1), -1, 1)))
    return group, centres, widest


def most_in_group(vectors: np.ndarray, centre: np.ndarray, widest: float) -> np.ndarray:
    """For each vector, what its product with a member of a group is at most, as a multiple of the member's length."""
    lengths = np.linalg.norm(vectors, axis=1)
    angle = np.arccos(np.clip(vectors @ centre / np.where(lengths > 0, lengths, 1), -1, 1))
    return lengths * np.cos(np.maximum(0, angle - widest - 1e-7))


def first_of_each(found: np.ndarray, k: int, least: np.ndarray) -> np.ndarray:
    """Of rows (number, vec_id, score), the `k` with the highest scores for each number, ties by the smaller vec_id.

    Where there are so many, the last one's score becomes the number's `least`: what a score must reach from now on.
    """
    found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
    place = np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0])
    full = found[place == k - 1]
    least[full[:, 0]] = full[:, 2]
    return found[place < k]
