"""Words of Arrow text columns as 64-bit hashes, computed on whole byte buffers at once.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Texts are read slice by slice, so memory follows the slice (or the longest single
text), not the batch. A null text has no words.

Hashes are polynomials modulo 2**64 over randomly mapped symbols, finished by a mixing step. Equal
sequences always get equal hashes; different ones share a hash about once in 2**64 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; small enough to stay near the processor's cache.
SLICE_BYTES = 1 << 20

SPACES = np.array([9, 10, 11, 12, 13, 32])

_BYTE_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = 0xD6E8FEB86659FD93 | 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _marked(values: np.ndarray) -> np.ndarray:
    marks = np.zeros(256, dtype=bool)
    marks[values] = True
    return marks


def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {lower: _byte_codes(lower) for lower in (False, True)}
_IS_SPACE = _marked(SPACES)
#: ASCII bytes other than letters and digits; words that these part hold no punctuation.
NOT_LETTERS = _marked(np.array([b for b in range(128) if not chr(b).isalnum()]))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int) -> None:
        self._bases = (base, pow(base, -1, 1 << 64))
        self._tables = [np.ones(1, dtype=np.uint64)] * 2

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._tables[0]) < n:
            for k, base in enumerate(self._bases):
                steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
                steps[0] = 1
                self._tables[k] = np.multiply.accumulate(steps)
        return self._tables[0], self._tables[1]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


class Words:
    """Words of consecutive texts: `hashes`, byte ranges `starts`/`ends` in `data`, and `bounds`.

    Words bounds[i] to bounds[i + 1] belong to text i.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, separators: np.ndarray = _IS_SPACE) -> None:
        offsets, data = text_buffers(texts)
        self.data, self.offsets = data, offsets
        self.is_space = space = separators[data]
        breaks = np.ones(len(data) + 1, dtype=bool)  # where a word cannot continue from the byte before
        breaks[1:-1] = space[:-1]
        breaks[offsets] = True
        inside = ~space
        self.starts = np.flatnonzero(breaks[:-1] & inside)
        ends = np.ones(len(data), dtype=bool)
        ends[:-1] = space[1:]
        ends[offsets[offsets > 0] - 1] = True
        self.ends = np.flatnonzero(ends & inside) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        if len(self.starts):
            up, down = _BYTE_POWERS.upto(len(data) + 1)
            sums = np.add.reduceat(np.where(separators, np.uint64(0), _CODES[lower])[data] * up[: len(data)], self.starts)
            self.hashes = mix(sums * down[self.starts])
        else:
            self.hashes = np.empty(0, dtype=np.uint64)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text_of_word(self) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def windows(self, size: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of `size` words that lie within one text.

        `hashes` may give other values for the words than their own.
        """
        hashes = self.hashes if hashes is None else hashes
        n = len(hashes)
        if n < size:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        up, down = _WORD_POWERS.upto(n + 1)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(hashes * up[:n], out=sums[1:])
        last = np.repeat(self.bounds[1:], np.diff(self.bounds))[: n - size + 1]
        first = np.flatnonzero(np.arange(size, n + 1) <= last)
        return first, mix((sums[first + size] - sums[first]) * down[first])

    def shingle_sets(self, size: int) -> list[np.ndarray]:
        """Sorted distinct hashes of each text's runs of `size` words; a shorter text is one run."""
        first, hashes = self.windows(size)
        cuts = np.searchsorted(first, self.bounds)
        sets = [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        n_words = np.diff(self.bounds)
        for i in np.flatnonzero((n_words > 0) & (n_words < size)):
            own = self.hashes[self.bounds[i] : self.bounds[i + 1]]
            sets[i] = mix(np.add.reduce(own * _WORD_POWERS.upto(size)[0][: len(own)], keepdims=True) + np.uint64(len(own)))
        return sets

    def joined(self, keep: np.ndarray) -> pa.Array:
        """Each text reduced to the words marked in `keep`, joined by one space."""
        kept = np.flatnonzero(keep)
        text = self.text_of_word()[kept]
        followed = self.ends[kept[:-1][text[1:] == text[:-1]]]  # white space, as another word follows
        change = np.zeros(len(self.data) + 1, dtype=np.int8)
        change[self.starts[kept]] += 1
        change[self.ends[kept]] -= 1
        taken = np.cumsum(change[:-1], dtype=np.int8) > 0
        taken[followed] = True
        data = self.data.copy()
        data[followed] = 32
        offsets = np.concatenate([[0], np.cumsum(taken)])[self.offsets]
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[taken])).cast(pa.string())


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of each text, and the bytes themselves, without copying; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset :][: len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return offsets - offsets[0], data


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a text column of about `limit` bytes, with the index of their first text."""
    if not len(texts):
        return
    offsets, _ = text_buffers(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, texts.slice(at, end - at)
        at = end
