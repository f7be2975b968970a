"""Exact mining of hard negatives with one shared candidate list for each group of similar anchors.

A vector's angle to the direction of a group bounds its product with every member. Each task sorts its vectors by
that bound once per group, and the group's anchors walk the same list from the top. An anchor leaves when no vector
further down can still matter to it; the walk ends with its last anchor.

Anchors are taken in blocks of a fixed size; each block reads the vectors twice, for positives and for negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenledger.llm.vectors import exact, first_of_each, group_by_direction, most_in_group, usable_vectors, whole_numbers
from greenledger.session import store

#: Anchors that the driver and every task hold at once.
ANCHOR_BLOCK = 4096
#: Vectors that a task sorts into lists at once, and how many the anchors of a group take from their list at a time.
VECTORS_AT_ONCE = 8192
STEP = 256

_FOUND = "want int, anchor_id long, positive_id long, positive_score long, vec_id long, score long"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, min_percent: int = 80) -> DataFrame:
    """For each anchor and positive, the most similar rows of other labels that are not more similar than the positive.

    `vectors` has vec_id, embedding and label. Scores are inner products of the components taken as floor(256 * x); higher ones come first,
    ties by the smaller vec_id. An anchor's positives are its first `positives` other rows of the same label. Its negatives are
    the first `negatives` rows of other labels that score from `min_percent` percent of the positive's score up to that score.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score; pairs without a negative have no row, and
    neither have those whose positive scores below 0. Rows with a null in vec_id, label, the vector or one of its components, or with a
    component that is not finite, take no part. Shorter vectors are filled up with zeros. Rows with the anchor's own vec_id are neither its positives nor its negatives.
    Other columns are ignored.
    """
    usable = usable_vectors(vectors.where("label is not null"), F.col("label").cast("long").alias("label"))
    anchors = usable.where(is_anchor)
    blocks = -(-anchors.count() // ANCHOR_BLOCK)
    found = usable.sparkSession.createDataFrame([], _RESULT)
    for block in range(blocks):
        rows = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        group = AnchorGroups(rows)
        everything = np.arange(len(rows))
        near = _best(usable, group, Wanted(everything, same_label=True), positives).toArrow()
        anchor, score = near["want"].to_numpy(), near["score"].to_numpy()
        # Percentages of whole scores, rounded up.
        wanted = Wanted(anchor, same_label=False, positive=near["vec_id"].to_numpy(), most=score, least=-(-min_percent * score // 100))
        # Stored, so that the next block can take this one's place.
        far = store(_best(usable, group, wanted, negatives), "hard-negatives")
        found = found.union(far.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return found


class AnchorGroups:
    """The anchors of a block, grouped by direction."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = whole_numbers(rows["embedding"])
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.group, self.centres, self.widest = group_by_direction(self.vectors)


class Wanted:
    """What is looked for: rows of an anchor's own or of other labels, with scores from `least` to `most`."""

    def __init__(self, anchor: np.ndarray, same_label: bool, positive: np.ndarray | None = None, most: np.ndarray | None = None, least: np.ndarray | None = None) -> None:
        self.anchor, self.same_label = anchor, same_label
        self.positive = np.zeros(len(anchor), dtype=np.int64) if positive is None else positive
        self.most = np.full(len(anchor), np.inf) if most is None else most
        self.least = np.full(len(anchor), -np.inf) if least is None else least


def _best(vectors: DataFrame, anchors: AnchorGroups, wanted: Wanted, k: int) -> DataFrame:
    """The first `k` rows for everything wanted, with their rank."""
    order = Window.partitionBy("want").orderBy(F.desc("score"), "vec_id")
    return (vectors.mapInArrow(lambda batches: _walked(batches, anchors, wanted, k), _FOUND)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def _walked(batches: Iterator[pa.RecordBatch], anchors: AnchorGroups, wanted: Wanted, k: int) -> Iterator[pa.RecordBatch]:
    """The best `k` rows of a partition for everything wanted."""
    least = wanted.least.astype(float)  # what a score must reach
    by_group = [np.flatnonzero(anchors.group[wanted.anchor] == g) for g in range(len(anchors.centres))]
    best = [np.empty((0, 3), dtype=np.int64) for _ in by_group]  # want, vec_id, score
    for batch in batches:
        for at in range(0, len(batch), VECTORS_AT_ONCE):
            part = batch.slice(at, VECTORS_AT_ONCE)
            ids, labels, vectors = part["vec_id"].to_numpy(), part["label"].to_numpy(), whole_numbers(part["embedding"], anchors.vectors.shape[1])
            for group, wants in enumerate(by_group):
                bound = most_in_group(vectors, anchors.centres[group], anchors.widest[group])
                listed = np.argsort(-bound, kind="stable")
                for start in range(0, len(listed), STEP):
                    reach = bound[listed[start]] * anchors.lengths[wanted.anchor[wants]]
                    wants = wants[reach + 1e-9 * np.abs(reach) + 1 >= least[wants]]
                    if not len(wants):
                        break
                    new = _matching(anchors, wanted, wants, ids, labels, vectors, listed[start : start + STEP], least, k)
                    best[group] = first_of_each(np.concatenate([best[group], new]), k, least)
    want, vec, score = np.concatenate([*best, np.empty((0, 3), dtype=np.int64)]).T
    most = np.where(np.isfinite(wanted.most), wanted.most, 0).astype(np.int64)
    columns = want.astype(np.int32), anchors.ids[wanted.anchor[want]], wanted.positive[want], most[want], vec, score
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["want", "anchor_id", "positive_id", "positive_score", "vec_id", "score"])


def _matching(anchors: AnchorGroups, wanted: Wanted, wants: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, listed: np.ndarray,
              least: np.ndarray, k: int) -> np.ndarray:
    """What the next vectors of a list hold for `wants`, as rows (want, vec_id, score): the best `k` of each, and ties with the last."""
    used, anchor = np.unique(wanted.anchor[wants], return_inverse=True)
    left, right = exact(anchors.vectors[used], vectors[listed])
    scores = (left @ right.T)[anchor]
    fits = ((anchors.labels[used][anchor][:, None] == labels[listed]) == wanted.same_label) & (anchors.ids[used][anchor][:, None] != ids[listed])
    fits &= (scores >= least[wants][:, None]) & (scores <= wanted.most[wants][:, None])
    if len(listed) > k:
        held = np.where(fits, scores, -np.inf)
        fits &= held >= np.partition(held, -k, axis=1)[:, -k, None]
    row, column = np.nonzero(fits)
    return np.stack([wants[row], ids[listed[column]], scores[row, column].astype(np.int64)], axis=1)
