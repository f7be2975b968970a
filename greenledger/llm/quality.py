"""Quality scores from a linear classifier on n-gram indicators scaled by naive Bayes.

A feature is an n-gram that occurs in a text or not. Every indicator is scaled by the log ratio of its
counts in good and bad texts, then a linear hinge-loss model is fitted by dual coordinate descent, and its
margins are turned into probabilities on texts that it has not seen.

Two kinds of n-grams are used: the words themselves, and runs of one to three word shapes. A shape tells
which kinds of characters a word holds and whether it repeats the word before, so shouting, tables, symbol
noise and stuck text show in any language and vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from greenledger.llm.words import Words, mix, text_slices

#: Labelled texts that a model is fitted on at most; they are held in the driver's memory as feature numbers.
SAMPLE_ROWS = 4000
#: n-grams are hashed to this many features, which bounds the model's size.
FEATURES = 1 << 18
#: Scores from here on count as good.
THRESHOLD = 0.3

_SMOOTHING = 1.0
_COST = 1.0
_EPOCHS = 12


def _kinds() -> np.ndarray:
    """One bit for each kind of byte: lower-case or non-ASCII, upper-case, digit, stop, mark, other symbol."""
    kinds = np.full(256, 32, dtype=np.uint8)
    kinds[97:123] = kinds[128:] = 1
    kinds[65:91] = 2
    kinds[48:58] = 4
    kinds[[ord(c) for c in ".,;:'\"()-"]] = 8
    kinds[[ord(c) for c in "!?"]] = 16
    return kinds


_KINDS = _kinds()
_REPEATS = 64


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text, as sorted numbers below FEATURES."""
    for _, part in text_slices(texts):
        words = Words(part, lower=True)
        if not len(words.hashes):
            yield from (np.empty(0, dtype=np.int32) for _ in range(len(part)))
            continue
        shapes = np.bitwise_or.reduceat(np.where(words.is_space, 0, _KINDS[words.data]), words.starts).astype(np.uint64)
        same = np.zeros(len(shapes), dtype=bool)
        same[1:] = words.hashes[1:] == words.hashes[:-1]
        shapes[same] |= np.uint64(_REPEATS)
        of = words.text_of_word()
        columns = [words.hashes, shapes]
        for n in (1, 2):
            before = np.full(len(shapes), 127, dtype=np.uint64)  # the text begins here
            before[n:] = np.where(of[n:] == of[:-n], shapes[:-n], before[n:])
            columns.append((columns[-1] << np.uint64(7)) + before)
        numbers = np.stack([mix(c + np.uint64(k)) >> np.uint64(46) for k, c in enumerate(columns)], axis=1).astype(np.int32)
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            yield np.unique(numbers[a:b])


@dataclass(frozen=True)
class QualityModel:
    """Weights of a fitted model: `ratios` scale the indicators, `weights` multiply them."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float

    def margin(self, features: np.ndarray) -> float:
        ratios = self.ratios[features]
        length = float(np.sqrt(ratios @ ratios)) or 1.0
        return float(ratios @ self.weights[features]) / length + float(self.weights[-1])

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.shift, -50, 50))))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit a model on the texts of `docs` (doc_id, text) that `labels` (doc_id, quality 0 or 1) covers.

    At most `sample_rows` labels are used, chosen by a hash of their id. Labels without a document, or with
    another value, are ignored. If one class is missing, every text scores that share of ones, or 0.5 without
    any label.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(
        _sample, "doc_id long, quality int, features binary").collect()
    rows.sort(key=lambda r: (r.doc_id, r.quality, r.features))
    texts = [np.frombuffer(r.features, dtype=np.int32) for r in rows]
    good = np.array([r.quality == 1 for r in rows], dtype=bool)
    if good.all() or not good.any():
        share = float(good.mean()) if len(good) else 0.5
        odds = np.log(np.clip(share, 1e-3, 1 - 1e-3) / np.clip(1 - share, 1e-3, 1 - 1e-3))
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES + 1), 0.0, float(odds))
    margins = np.zeros(len(texts))
    for fold in range(3):
        inside = np.arange(len(texts)) % 3 == fold
        model = _fitted([t for t, out in zip(texts, inside) if not out], good[~inside])
        margins[inside] = [model.margin(t) for t, out in zip(texts, inside) if out]
    slope, shift = _calibrated(margins, good)
    model = _fitted(texts, good)
    return QualityModel(model.ratios, model.weights, slope, shift)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """`docs` (with a `text`) with score, from 0 to 1, and predicted, 1 if the score reaches `threshold`.

    A null text scores as an empty one. Columns named score or predicted are replaced; all others pass through.
    """
    rest = docs.drop("score", "predicted")
    at = rest.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.fromiter((model.score(f) for f in text_features(batch.column(at))), dtype=np.float64, count=len(batch))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                names=[*batch.schema.names, "score", "predicted"])

    return rest.mapInArrow(scored, T.StructType(
        [*rest.schema.fields, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]))


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"].cast(pa.int64()), "quality": batch["quality"].cast(pa.int32()),
            "features": pa.array([f.tobytes() for f in text_features(batch["text"])], type=pa.binary())})


def _fitted(texts: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Scale by log-count ratios, then minimise the hinge loss one text at a time in its dual."""
    counts = [np.bincount(np.concatenate([np.empty(0, np.int32), *(t for t, g in zip(texts, good) if g == side)]),
                          minlength=FEATURES) + _SMOOTHING for side in (True, False)]
    ratios = np.log(counts[0] / good.sum()) - np.log(counts[1] / (~good).sum())
    rows = []
    for features in texts:
        values = ratios[features]
        rows.append(values / (np.sqrt(values @ values) or 1.0))
    sign = np.where(good, 1.0, -1.0)
    limit = _COST * len(good) / (2 * np.where(good, good.sum(), (~good).sum()))  # both classes weigh the same
    weights, alpha, rng = np.zeros(FEATURES + 1), np.zeros(len(texts)), np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(texts)):
            margin = sign[i] * (rows[i] @ weights[texts[i]] + weights[-1])
            new = min(max(alpha[i] + (1 - margin) / (rows[i] @ rows[i] + 1), 0.0), limit[i])
            if new != alpha[i]:
                change = (new - alpha[i]) * sign[i]
                weights[texts[i]] += change * rows[i]
                weights[-1] += change
                alpha[i] = new
    return QualityModel(ratios, weights, 1.0, 0.0)


def _calibrated(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the margins best, by Newton steps."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    goal = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    found = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -50, 50)))
        found += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (goal - p) - 1e-3 * found)
    return float(found[0]), float(found[1])
