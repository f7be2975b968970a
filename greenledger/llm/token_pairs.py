"""Alignment of two tokenizers over a corpus, with corpus-wide counts of linked token pairs.

Both tokenizers cut the same bytes, so a token of one is linked with every token of the other whose bytes it
overlaps. Neither lets a token begin before a space and end after it, so texts are read as runs from space to space, and
a run that recurs is aligned once per task.

The distinct linked pairs of the corpus get a minimal perfect hash: a number from 0 on, without gaps and
without a table of the pairs' own values. Tasks count in dense vectors indexed by that number, and vectors are
summed in a tree. A second pass aligns the documents again and looks their pairs up. Next to its count each number
keeps its pair, so that a pair of another part of the table is told apart.

Hash and counts go to the tasks in blocks of a fixed number of pairs, with one pass over the documents for each; even
large corpora have few blocks, as pairs are bounded by the two vocabularies.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain, count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.llm.words import mix, text_slices
from greenledger.session import store

#: Pairs hashed together, on average.
BUCKET_PAIRS = 2048
#: Pairs whose hash and counts a task holds at once, about 20 bytes each.
BLOCK_PAIRS = 1 << 22
#: Count vectors that one task sums up.
FAN_IN = 16
#: Aligned runs that a task remembers, and the tokens they may have in all.
MOST_RUNS = 1 << 19
MOST_TOKENS = 1 << 23

#: How byte-level vocabularies cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The characters that Unicode counts as white space.
_WHITE = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: From a space that follows something else than white space up to the next such space.
_RUN = re.compile(f" [^ ]*(?:(?<=[{_WHITE}]) [^ ]*)*")

_TABLE = "bucket long, seed long, shifts binary, keys binary, firsts binary"


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Align the tokens of `docs` (doc_id, text) under a byte-level BPE vocabulary (a) and a piece model (b).

    `byte_vocabulary` is the path of a tokenizers JSON file whose merges are numbered in order, `piece_model` that of a
    sentencepiece model that puts a space before a text. The driver reads both files. Strings of special tokens are plain text.

    Returns per row doc_id; n_a and n_b, its tokens; n_groups, the smallest runs of tokens that cover the same bytes;
    n_links, the pairs of an a and a b token that overlap; n_best, those links whose pair is in as many
    documents as any pair of its a token; count_sum, the documents that hold the pair linked, summed over the links; and
    groups_sha256, a digest of the groups as `a1,a2|b1;a3|b2,b3`. Texts that are null, empty, or that one of the tokenizers
    does not give back byte by byte, have no tokens: zeros and an empty digest. Rows are documents of their own, whatever
    their doc_id; other columns are ignored.
    """
    files = Path(byte_vocabulary).read_bytes(), Path(piece_model).read_bytes()
    docs = docs.select("doc_id", "text")
    seen = store(docs.select("text").mapInArrow(lambda b: _pairs_of_task(b, files), "key long, first int, n long"), "pairs")
    pairs = store(seen.groupBy("key").agg(F.first("first").alias("first")), "distinct-pairs")
    n_pairs = pairs.count()
    buckets, blocks = max(1, n_pairs // BUCKET_PAIRS), max(1, -(-n_pairs // BLOCK_PAIRS))
    bucket = F.pmod(F.shiftrightunsigned("key", 20), F.lit(buckets))
    hashed = store(pairs.withColumn("bucket", bucket).groupBy("bucket").applyInArrow(_place, _TABLE), "pair-hash")
    in_block = lambda block: hashed.where(F.pmod("bucket", F.lit(blocks)) == block).toArrow()

    sums = [store(_summed(seen, PairTable(in_block(block), buckets)), "pair-counts") for block in range(blocks)]
    best = np.zeros(1, dtype=np.int64)  # by a token, so bounded by its vocabulary
    for block, counts in enumerate(sums):
        table = PairTable(in_block(block), buckets, counts.toArrow())
        best = np.pad(best, (0, max(0, table.firsts.max(initial=0) + 1 - len(best))))
        np.maximum.at(best, table.firsts, table.counts)
    found = docs.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for block, counts in enumerate(sums):
        table = PairTable(in_block(block), buckets, counts.toArrow())
        table.is_best = table.counts == best[table.firsts]
        if block < blocks - 1:
            found = store(found.mapInArrow(lambda b, table=table: _looked_up(b, files, table), found.schema), "looked-up")
    return found.mapInArrow(lambda b: _aligned(b, files, table), (
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"))


@cache
def _tokenizers(byte_vocabulary: bytes, piece_model: bytes) -> tuple[tiktoken.Encoding, np.ndarray, sentencepiece.SentencePieceProcessor, np.ndarray, pa.Array]:
    """Both tokenizers, with the lengths of their tokens and the bytes of the pieces."""
    model = json.loads(byte_vocabulary)["model"]
    # Printable bytes stand for themselves, the others for the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
    plain = lambda token: bytes(map(byte_of.__getitem__, token))
    merged = [plain("".join(m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
    tokens = sorted((i, plain(t)) for t, i in model["vocab"].items() if i < 256 + len(merged))
    pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    names = [*map(pieces.id_to_piece, range(pieces.get_piece_size()))]
    if [t for _, t in tokens[256:]] != merged or any(re.search(f"[^{_WHITE}▁]▁", name) for name in names):
        raise ValueError("merges must be numbered in order, and no piece may go on after a space")
    texts = pa.array([bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)])
    return (tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks={t: i for i, t in tokens}, special_tokens={}),
            np.array([len(t) for _, t in tokens]), pieces, pc.binary_length(texts).to_numpy(), texts)


class Runs:
    """Runs of text with their alignment, and the pairs that they link, both numbered as they come."""

    def __init__(self, files: tuple[bytes, bytes]) -> None:
        self.files = files
        self.numbers: dict[str, int] = {}
        self.sizes = np.empty((0, 4), dtype=np.int64)  # a tokens, b tokens, groups, links; zeros if a tokenizer does not give the run back
        self.links = np.empty(0, dtype=np.int64)  # pair numbers, run by run
        self.written = np.empty(0, dtype=np.int32)  # tokens, group by group, with the mark that follows each in `marked`
        self.pairs: dict[int, int] = {}

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The runs of all texts that have tokens, as the text and the number of each run."""
        split = [_RUN.findall(f" {t}") if t else [] for t in texts]
        runs = [*chain.from_iterable(split)]
        new = [run for run in dict.fromkeys(runs) if run not in self.numbers]
        if new:
            self._add(new)
        numbers = np.fromiter(map(self.numbers.__getitem__, runs), dtype=np.int64, count=len(runs))
        rows = np.repeat(np.arange(len(texts)), [len(s) for s in split])
        whole = np.ones(len(texts), dtype=bool)
        whole[rows[self.sizes[numbers, 0] == 0]] = False
        return rows[whole[rows]], numbers[whole[rows]]

    def _add(self, runs: list[str]) -> None:
        """Align new runs, all at once: where tokens of both kinds end together, a group ends."""
        first, a_lengths, second, b_lengths, pieces = _tokenizers(*self.files)
        # The model puts the space before a run itself, but only before a run with text.
        found = [b or [second.piece_to_id("▁")] for b in second.encode([run[1:] for run in runs], num_threads=1)]
        texts = [run.encode() for run in runs]
        joined = lambda ids: pieces.take(ids).buffers()[2].to_pybytes()
        b = np.array([*chain.from_iterable(found)], dtype=np.int64)
        kept = range(len(runs))
        if joined(b) != b"".join(texts):
            kept = [i for i, ids in enumerate(found) if joined(ids) == texts[i]]
            b = np.array([*chain.from_iterable(found[i] for i in kept)], dtype=np.int64)
        # A run that ends in white space would change how the next one is cut, so each of those ends its text.
        stops = [n for n, i in enumerate(kept, 1) if runs[i][-1].isspace()]
        parts = ["".join(runs[i] for i in kept[s:e]) for s, e in zip([0, *stops], [*stops, len(kept)])]
        a = np.concatenate([first.encode_to_numpy(t, disallowed_special=()) for t in parts]).astype(np.int64)

        ends = np.cumsum(np.array([len(texts[i]) for i in kept], dtype=np.int64))
        a_ends, b_ends = np.cumsum(a_lengths[a]), np.cumsum(b_lengths[b])
        cut_a, cut_b = np.zeros((2, (ends[-1] if kept else 0) + 1), dtype=bool)
        cut_a[a_ends], cut_b[b_ends] = True, True
        links = np.flatnonzero(cut_a | cut_b)  # each stretch between two cuts belongs to one token of each kind
        pairs, pair = np.unique(a[np.cumsum(cut_a)[links - 1]] << 32 | b[np.cumsum(cut_b)[links - 1]], return_inverse=True)
        numbers = np.array([self.pairs.setdefault(p, len(self.pairs)) for p in pairs.tolist()], dtype=np.int64)
        sizes = np.zeros((len(runs), 4), dtype=np.int64)
        for column, at in enumerate((a_ends, b_ends, np.flatnonzero(cut_a & cut_b), links)):
            sizes[kept, column] = np.diff(np.searchsorted(at, ends, side="right"), prepend=0)

        groups = np.cumsum(cut_a & cut_b)
        of = np.concatenate([2 * groups[a_ends - 1], 2 * groups[b_ends - 1] + 1])
        order = np.argsort(of, kind="stable")
        written, of = np.concatenate([a, b])[order], of[order]
        marks = np.where(of % 2, 2, 1) * (np.diff(of, append=-1) != 0)
        self.written = np.concatenate([self.written, (written + _marked(*self.files)[0] * marks).astype(np.int32)])
        self.sizes, self.links = np.concatenate([self.sizes, sizes]), np.concatenate([self.links, numbers[pair]])
        self.numbers.update(zip(runs, range(len(self.numbers), len(self.sizes))))

    def links_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The links of each of the runs: where the run stands in `numbers`, and the number of the pair."""
        return _spread(self.sizes[:, 3], self.links, numbers)

    def keys(self, start: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """For the pairs from a number on, a key spread over all 64-bit numbers, which no two pairs share, and the a token."""
        pairs = np.array([*islice(self.pairs, start, None)], dtype=np.uint64)
        return mix(pairs), (pairs >> np.uint64(32)).astype(np.int32)

    def digests(self, rows: np.ndarray, numbers: np.ndarray, n: int) -> list[str]:
        """SHA-256 of each text's groups in decimal."""
        row, written = _spread(self.sizes[:, 0] + self.sizes[:, 1], self.written, numbers)
        cuts = np.searchsorted(rows[row], np.arange(n + 1)).tolist()
        texts = [*map(_marked(*self.files)[1].__getitem__, written.tolist())]
        return [hashlib.sha256("".join(texts[s:e])[:-1].encode()).hexdigest() if s < e else "" for s, e in zip(cuts, cuts[1:])]


@cache
def _marked(byte_vocabulary: bytes, piece_model: bytes) -> tuple[int, list[str]]:
    """The larger vocabulary's size, and all ids in decimal, followed by each of the three marks."""
    _, a_lengths, _, b_lengths, _ = _tokenizers(byte_vocabulary, piece_model)
    size = max(len(a_lengths), len(b_lengths))
    return size, [f"{i}{mark}" for mark in ",|;" for i in range(size)]


def _spread(sizes: np.ndarray, values: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of each of the numbered runs, of which each has as many as `sizes` says, with the place of the run."""
    n = sizes[numbers]
    first = (np.cumsum(sizes) - sizes)[numbers]
    return np.repeat(np.arange(len(numbers)), n), values[np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())]


def _slices(batches: Iterator[pa.RecordBatch], files: tuple[bytes, bytes]) -> Iterator[tuple[pa.RecordBatch, Runs, np.ndarray, np.ndarray]]:
    """Parts of the batches with what `Runs` reads from their texts; now and then the runs start anew."""
    runs = Runs(files)
    for batch in batches:
        for at, texts in text_slices(batch["text"]):
            if len(runs.numbers) > MOST_RUNS or len(runs.written) > MOST_TOKENS:
                runs = Runs(files)
            yield batch.slice(at, len(texts)), runs, *runs.read(texts.to_pylist())


def _pairs_of_task(batches: Iterator[pa.RecordBatch], files: tuple[bytes, bytes]) -> Iterator[pa.RecordBatch]:
    """Distinct pairs, with the number of documents that hold them; again for each new set of runs."""

    def counted() -> pa.RecordBatch:
        keys, first = known.keys()
        return pa.RecordBatch.from_pydict({"key": pa.array(keys.view(np.int64)), "first": pa.array(first), "n": pa.array(n)})

    known, n = None, np.zeros(0, dtype=np.int64)
    for _, runs, rows, numbers in _slices(batches, files):
        if known is not runs:
            if known:
                yield counted()
            known, n = runs, np.zeros(0, dtype=np.int64)
        size = max(1, len(runs.pairs))
        run, pair = runs.links_of(numbers)
        once = np.unique(rows[run] * size + pair) % size
        n = np.pad(n, (0, len(runs.pairs) - len(n))) + np.bincount(once, minlength=len(runs.pairs))
    if known:
        yield counted()


def _homes(keys: np.ndarray, seeds: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The family of each key in its bucket, and its place before the family is shifted."""
    spread = mix(keys ^ mix(seeds.astype(np.uint64) + np.uint64(1)))
    sizes = sizes.astype(np.uint64)
    return ((spread & np.uint64(0xFFFFFFFF)) % (sizes // np.uint64(2) + np.uint64(1))).astype(np.int64), ((spread >> np.uint64(32)) % sizes).astype(np.int64)


def _place(bucket: pa.Table) -> pa.Table:
    """A minimal perfect hash of one bucket: families of keys are shifted together until all have a place of their own."""
    keys, firsts = bucket["key"].to_numpy().view(np.uint64), bucket["first"].to_numpy()
    n = len(keys)
    for seed in count():
        family, home = _homes(keys, np.full(n, seed), np.full(n, n))
        if len(np.unique(family * n + home)) < n:
            continue
        shifts, free = np.zeros(n // 2 + 1, dtype=np.int32), np.ones(n, dtype=bool)
        order = np.argsort(family, kind="stable")
        sizes = np.bincount(family, minlength=len(shifts))
        starts = np.cumsum(sizes) - sizes
        for f in np.argsort(-sizes, kind="stable")[: (sizes > 1).sum()]:
            homes = home[order[starts[f] : starts[f] + sizes[f]]]
            fits = np.logical_and.reduce([np.roll(free, -h) for h in homes])
            shifts[f] = fits.argmax()
            if not fits[shifts[f]]:
                break
            free[(homes + shifts[f]) % n] = False
        else:
            single = np.flatnonzero(sizes == 1)
            shifts[single] = (np.flatnonzero(free) - home[order[starts[single]]]) % n
            place = np.argsort((home + shifts[family]) % n)
            return pa.table({"bucket": bucket["bucket"][:1], "seed": pa.array([seed]), "shifts": pa.array([shifts.tobytes()]),
                             "keys": pa.array([keys[place].tobytes()]), "firsts": pa.array([firsts[place].tobytes()])})


class PairTable:
    """The hash of one block of pairs and, once they are known, the pairs' counts."""

    def __init__(self, rows: pa.Table, buckets: int, counts: pa.Table | None = None) -> None:
        rows = rows.sort_by("bucket")
        joined = lambda name, dtype: np.frombuffer(b"".join(rows[name].to_pylist()), dtype=dtype)
        self.keys, self.shifts, self.firsts = joined("keys", np.uint64), joined("shifts", np.int32), joined("firsts", np.int32)
        self.of_bucket = np.full(buckets, -1)
        self.buckets = rows["bucket"].to_numpy()
        self.of_bucket[self.buckets] = np.arange(len(rows))
        self.seeds = rows["seed"].to_numpy()
        self.sizes = np.array([len(x) // 8 for x in rows["keys"].to_pylist()], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        families = self.sizes // 2 + 1
        self.first_shifts = np.cumsum(families) - families
        if counts is not None:
            self.counts = np.frombuffer(b"".join(counts.sort_by("bucket")["counts"].to_pylist()), dtype=np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys this block has, and the number of each of those."""
        bucket = self.of_bucket[((keys >> np.uint64(20)) % np.uint64(len(self.of_bucket))).astype(np.int64)]
        here = np.flatnonzero(bucket >= 0)
        bucket, keys = bucket[here], keys[here]
        family, home = _homes(keys, self.seeds[bucket], self.sizes[bucket])
        number = self.starts[bucket] + (home + self.shifts[self.first_shifts[bucket] + family]) % self.sizes[bucket]
        known = self.keys[number] == keys
        return here[known], number[known]


def _summed(seen: DataFrame, table: PairTable) -> DataFrame:
    """Documents per pair, as one dense vector for each bucket, from the counts of all tasks."""

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, task = np.zeros(len(table.keys), dtype=np.int64), None
        for batch in batches:
            at, number = table.find(batch["key"].to_numpy().view(np.uint64))
            np.add.at(counts, number, batch["n"].to_numpy()[at])
            task = batch["task"][0].as_py() if len(batch) else task
        if task is not None:
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array(table.buckets), "task": pa.array(np.full(len(table.buckets), task)),
                "counts": pa.array([counts[s : s + n].tobytes() for s, n in zip(table.starts, table.sizes)], type=pa.binary())})

    def added(vectors: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x.as_buffer(), dtype=np.int64) for x in vectors["counts"]], axis=0)
        return pa.table({"bucket": vectors["bucket"][:1], "task": pa.array([vectors["task"][0].as_py() // FAN_IN]), "counts": pa.array([total.tobytes()])})

    schema = "bucket long, task long, counts binary"
    numbered = seen.withColumn("task", F.spark_partition_id().cast("long"))
    tasks = (numbered.agg(F.max("task")).first()[0] or 0) + 1
    vectors = numbered.mapInArrow(dense, schema)
    while tasks > 1:
        vectors = vectors.groupBy("bucket", F.floor(F.col("task") / FAN_IN)).applyInArrow(added, schema)
        tasks = -(-tasks // FAN_IN)
    return vectors


def _counts(slices: Iterator[tuple], table: PairTable) -> Iterator[tuple]:
    """The slices, each with its columns n_best and count_sum, to which the counts of one block of pairs are added."""
    known = None
    for part, runs, rows, numbers in slices:
        if known is not runs:
            known, of_pair, of_run = runs, np.zeros((0, 2)), np.zeros((0, 2))
        at, number = table.find(runs.keys(len(of_pair))[0])
        more = np.zeros((len(runs.pairs) - len(of_pair), 2))
        more[at] = np.stack([table.is_best[number], table.counts[number]], axis=1)
        of_pair = np.concatenate([of_pair, more])
        run, pair = runs.links_of(np.arange(len(of_run), len(runs.numbers)))
        of_run = np.concatenate([of_run, np.stack([
            np.bincount(run, weights=x, minlength=len(runs.numbers) - len(of_run)) for x in of_pair[pair].T], axis=1)])
        sums = [pa.array(part[name].to_numpy() + np.bincount(rows, weights=x, minlength=len(part)).astype(np.int64))
                for name, x in zip(("n_best", "count_sum"), of_run[numbers].T)]
        yield part, runs, rows, numbers, sums


def _looked_up(batches: Iterator[pa.RecordBatch], files: tuple[bytes, bytes], table: PairTable) -> Iterator[pa.RecordBatch]:
    for part, *_, sums in _counts(_slices(batches, files), table):
        yield pa.RecordBatch.from_arrays([part["doc_id"], part["text"], *sums], names=["doc_id", "text", "n_best", "count_sum"])


def _aligned(batches: Iterator[pa.RecordBatch], files: tuple[bytes, bytes], table: PairTable) -> Iterator[pa.RecordBatch]:
    """The result rows, after adding the counts of the last block of pairs."""
    for part, runs, rows, numbers, sums in _counts(_slices(batches, files), table):
        sizes = [pa.array(np.bincount(rows, weights=n, minlength=len(part)).astype(np.int64)) for n in runs.sizes[numbers].T]
        digests = pa.array(runs.digests(rows, numbers, len(part)), type=pa.string())
        yield pa.RecordBatch.from_arrays([part["doc_id"], *sizes, *sums, digests],
                                         names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])
