"""Removal of long passages that occur more than once in a corpus.

A passage is `WINDOW` consecutive words. Hashing every window of a corpus and shuffling the hashes
costs eight bytes a word. Instead, short windows ("anchors") are hashed only at word positions whose
remainder modulo `PERIOD` is in `COVER`. Every remainder is a difference of two members of `COVER`,
so any two equal passages, wherever they start, hold an anchor at the same place. Only passages
around an anchor that occurs twice are then extended to full length and compared.

Documents are dealt into blocks by hash. Each block sends its distinct hashes, sorted, in one binary
value per hash range, and gets back one bit per hash: whether another block has it too. So a passage
that a third of all documents share sends one hash per block, and no document positions are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.llm.words import Words
from greenledger.session import store

WINDOW = 35
#: Each remainder modulo PERIOD is the difference of exactly one pair of COVER, or 0.
PERIOD = 21
COVER = (0, 1, 4, 14, 16)

#: Text bytes of a block, and text bytes behind the hashes of one range.
BLOCK_BYTES = 4 << 20
RANGE_BYTES = 32 << 20

_HASHES = "block int, range int, hashes binary"
_MARKS = "block int, range int, marks binary"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document of `docs` (doc_id, text) without the words of its repeated passages.

    A word goes if some run of `window` words that holds it also starts at any other place of the
    corpus, the same document included. Runs are judged on the input, not on what is left.

    Returns doc_id, n_words, n_removed and kept_text, the kept words joined by one space. A null or
    empty text gives no words and an empty kept_text. Texts shorter than `window` are kept whole. Rows
    with the same doc_id, even wholly equal ones, are documents of their own. Other columns are ignored.
    """
    if window <= PERIOD:
        raise ValueError(f"window must be longer than {PERIOD} words")
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(2 * parts, size // BLOCK_BYTES)
    ranges = max(1 + parts // 4, size // RANGE_BYTES)

    dealt = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"), "doc_id", "text")
    by_block = lambda df: df.groupBy("block")

    def anchor_hashes(table: pa.Table) -> pa.Table:
        return _by_range(table, _Block(table, window).anchors, ranges)

    def passage_hashes(table: pa.Table, marks: pa.Table) -> pa.Table:
        return _by_range(table, _Block(table, window).find_passages(marks, ranges), ranges)

    def without_repeats(table: pa.Table, marks: pa.Table) -> pa.Table:
        kind = marks["passages"].to_numpy(zero_copy_only=False).astype(bool)
        block = _Block(table, window)
        block.find_passages(marks.filter(pa.array(~kind)), ranges)
        return block.kept(marks.filter(pa.array(kind)), ranges)

    anchors = store(_seen_elsewhere(by_block(dealt).applyInArrow(anchor_hashes, _HASHES)), "anchors")
    passages = _seen_elsewhere(
        by_block(dealt).cogroup(by_block(anchors)).applyInArrow(passage_hashes, _HASHES))
    marks = anchors.withColumn("passages", F.lit(False)).union(passages.withColumn("passages", F.lit(True)))
    return by_block(dealt).cogroup(by_block(marks)).applyInArrow(
        without_repeats, "doc_id long, n_words long, n_removed long, kept_text string")


class _Block:
    """The words of one block of documents and the hashes that it shares with others."""

    def __init__(self, table: pa.Table, window: int) -> None:
        self.ids, self.window = table["doc_id"], window
        self.words = Words(table["text"])
        first, hashes = self.words.windows(window - PERIOD + 1)
        in_text = first - np.repeat(self.words.bounds[:-1], np.diff(self.words.bounds))[first]
        chosen = np.isin(np.arange(PERIOD), COVER)[in_text % PERIOD]
        self.anchor_at = first[chosen]
        self.anchors, self._anchor, self._anchor_n = np.unique(
            hashes[chosen], return_inverse=True, return_counts=True)

    def find_passages(self, marks: pa.Table, ranges: int) -> np.ndarray:
        """Distinct hashes of the passages that hold an anchor which occurs at least twice."""
        twice = (self._anchor_n > 1) | _unpacked(marks, self.anchors, ranges)
        before = np.zeros(len(self.words.hashes) + 1, dtype=np.int64)
        before[self.anchor_at[twice[self._anchor]] + 1] = 1
        np.cumsum(before, out=before)
        first, hashes = self.words.windows(self.window)
        near = before[first + PERIOD] > before[first]
        self.passage_at = first[near]
        self.passages, self._passage, self._passage_n = np.unique(
            hashes[near], return_inverse=True, return_counts=True)
        return self.passages

    def kept(self, marks: pa.Table, ranges: int) -> pa.Table:
        """The documents without the words of passages that occur at least twice."""
        words = self.words
        twice = (self._passage_n > 1) | _unpacked(marks, self.passages, ranges)
        starts = self.passage_at[twice[self._passage]]
        depth = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        depth[starts] += 1  # starts differ, so plain indexing counts each
        depth[starts + self.window] -= 1
        keep = np.cumsum(depth)[:-1] == 0
        n_words = np.diff(words.bounds)
        n_kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[words.bounds])
        return pa.table({"doc_id": self.ids, "n_words": n_words, "n_removed": n_words - n_kept,
                         "kept_text": words.joined(keep)})


def _cuts(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of `ranges` equal ranges of hash values begins and ends in the sorted `hashes`."""
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])


def _by_range(table: pa.Table, hashes: np.ndarray, ranges: int) -> pa.Table:
    """One row for each range of hash values that the sorted `hashes` reach."""
    cuts = _cuts(hashes, ranges)
    filled = np.flatnonzero(np.diff(cuts))
    block = table["block"][0].as_py()
    return pa.table({
        "block": pa.array(np.full(len(filled), block, dtype=np.int32)),
        "range": pa.array(filled.astype(np.int32)),
        "hashes": pa.array([hashes[cuts[i] : cuts[i + 1]].tobytes() for i in filled], type=pa.binary()),
    })


def _seen_elsewhere(hashes: DataFrame) -> DataFrame:
    """For each row of hashes, one bit per hash: whether a row of another block has it too."""

    def mark(table: pa.Table) -> pa.Table:
        rows = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table["hashes"]]
        every = np.concatenate(rows)
        order = np.argsort(every)
        same = every[order[1:]] == every[order[:-1]]
        twice = np.zeros(len(every), dtype=bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        bits = [np.packbits(x).tobytes() for x in np.split(twice, np.cumsum([len(x) for x in rows])[:-1])]
        return pa.table({"block": table["block"], "range": table["range"], "marks": pa.array(bits, type=pa.binary())})

    return hashes.groupBy("range").applyInArrow(mark, _MARKS)


def _unpacked(marks: pa.Table, hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The marks that came back for a block's sorted `hashes`."""
    cuts = _cuts(hashes, ranges)
    out = np.zeros(len(hashes), dtype=bool)
    for i, bits in zip(marks["range"].to_pylist(), marks["marks"]):
        out[cuts[i] : cuts[i + 1]] = np.unpackbits(
            np.frombuffer(bits.as_buffer(), dtype=np.uint8), count=cuts[i + 1] - cuts[i])
    return out
