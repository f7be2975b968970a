"""Groups of near-duplicate documents, by a forest of sorted MinHash signatures.

Every document has one signature of its distinct word shingles. Each tree of the forest sorts all
signatures from another position on. Similar documents share long signature prefixes and so stand
next to each other, and where many documents share a prefix the order looks deeper by itself: no
depth or bucket size is set. Neighbours whose signatures agree well enough are candidates.

Documents that candidates tie together, directly or over others, form a crowd. Inside its crowd every document is
compared with every other one on full shingle sets, so a partner that stands far away in every tree is found too.
Sets are sent as their difference from the set of the crowd's first document, which is small where many documents
are almost the same, and crowds of any size are dealt out in blocks of bounded size.

Documents with equal shingle sets stand in for each other, so thousands of copies cost one signature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.llm.components import connected_components, stars
from greenledger.llm.words import Words, mix, text_slices
from greenledger.session import store

SHINGLE_WORDS = 5
MIN_PERCENT = 75

#: Hash functions of a signature. At a similarity of 0.75, 48 of them agree on average, and fewer
#: than MIN_AGREEING once in about 30,000 pairs.
SIGNATURE = 64
MIN_AGREEING = 34
#: Trees, and signature values by which each tree sorts.
TREES = 12
DEPTH = 8
#: How far apart in a tree's order candidates may stand. They only have to tie crowds together.
REACH = 4
#: What a part of a crowd may hold: bytes of text, where each document counts for ROW_BYTES more. Two parts meet in a task.
PART_BYTES = 8 << 20
ROW_BYTES = 8 << 10
#: Shingles that more documents of a task share are counted by a matrix product, others one by one.
OFTEN = 32

_SEEDS = mix(np.arange(1, 2 * SIGNATURE + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, SIGNATURE, 1)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents of `docs` (doc_id, text) that share at least 75% of their 5-word shingles.

    Letters A-Z count as lower case. A text of fewer words is one shingle; a null or empty text has none
    and is linked with nothing. Groups are connected components: a chain of links makes one group.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group) and kept (whether this is
    that document), one row per input row. A doc_id should name one row: different texts that share one count as
    versions of one document and may end in one group. Rows without a doc_id are linked with nothing and kept. Other
    columns are ignored.
    """
    return _grouped(_signed(docs), docs).withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))


def linked_texts(texts: DataFrame) -> DataFrame:
    """The groups of `near_duplicates` as (id, component), one row per doc_id that is not the first of its group.

    For tables that repeat rows many times: a doc_id must have the same text wherever it occurs.
    """
    return (_grouped(_signed(texts), texts.dropDuplicates(["doc_id"])).where("component_id != doc_id")
            .groupBy(F.col("doc_id").alias("id")).agg(F.min("component_id").alias("component")))


def _signed(docs: DataFrame) -> DataFrame:
    return store(docs.select("doc_id", "text").mapInArrow(
        _signatures, "doc_id long, n_shingles long, key binary, signature binary, sketch binary"), "signatures")


def _grouped(signed: DataFrame, docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every signed row; `docs` holds the text of every doc_id."""
    has_set = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    sets = store(signed.where(has_set).groupBy("key").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature"), F.first("sketch").alias("sketch")), "sets")
    components = connected_components(_links(connected_components(_candidates(sets)), docs))
    groups = sets.join(components, "id", "left").select("key", F.coalesce("component", "id").alias("component"))
    return (signed.select("doc_id", "n_shingles", F.when(has_set, F.col("key")).alias("key")).join(groups, "key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of shingles, a 128-bit fingerprint of their set, its MinHash signature, and the last byte of
    each signature value, which is enough to tell how many agree."""
    for batch in batches:
        for at, texts in text_slices(batch["text"]):
            sets = Words(texts, lower=True).shingle_sets(SHINGLE_WORDS)
            signatures = [_signature(s) for s in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].slice(at, len(texts)),
                "n_shingles": pa.array([len(s) for s in sets], type=pa.int64()),
                "key": pa.array([_fingerprint(s) for s in sets], type=pa.binary()),
                "signature": pa.array([s.tobytes() for s in signatures], type=pa.binary()),
                "sketch": pa.array([s.astype(np.uint8).tobytes() for s in signatures], type=pa.binary()),
            })


def _fingerprint(shingles: np.ndarray) -> bytes:
    halves = [np.add.reduce(x, dtype=np.uint64) for x in (shingles, mix(shingles ^ np.uint64(0x5BD1E995)))]
    return np.array(halves, dtype=np.uint64).tobytes()


def _signature(shingles: np.ndarray) -> np.ndarray:
    """For each hash function, the least value over the set; big-endian, so bytes sort like numbers."""
    least = np.full(SIGNATURE, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(shingles), 4096):
        part = (shingles[at : at + 4096] >> np.uint64(32)).astype(np.uint32)
        least = np.minimum(least, ((part ^ _SEEDS[0]) * (_SEEDS[1] | np.uint32(1))).min(axis=1))
    return least.astype(">u4")


def _candidates(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) that tie together all documents that stand close in some tree and look similar."""
    step = SIGNATURE // TREES * 4
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["tree", "path", "id"]
    trees = (sets.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
             .select("tree", F.expr(f"substring(concat(signature, signature), 1 + {step} * tree, {4 * DEPTH})").alias("path"),
                     "id", "n", "sketch"))
    return trees.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(_neighbours, "a long, b long")


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between close rows of a sorted tree that share the first value of their path and look similar.

    The end of a partition also ends the search, which hides a pair only if it happens in every tree.
    """
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([last, table]) if last else table
        old = len(last) if last else 0
        last = table.slice(max(0, len(table) - REACH))
        tree, ids, n = (table[c].to_numpy() for c in ("tree", "id", "n"))
        path = _matrix(table["path"], np.uint32)[:, 0]
        sketch = _matrix(table["sketch"], np.uint8)
        found = []
        for apart in range(1, REACH + 1):
            left = np.arange(max(0, old - apart), len(table) - apart)
            right = left + apart
            close = ((tree[left] == tree[right]) & (path[left] == path[right])
                     & (100 * np.minimum(n[left], n[right]) >= MIN_PERCENT * np.maximum(n[left], n[right])))
            left, right = left[close], right[close]
            alike = (sketch[left] == sketch[right]).sum(axis=1) >= MIN_AGREEING
            found.append(np.stack([ids[left[alike]], ids[right[alike]]]))
        yield stars(*np.concatenate(found, axis=1))


def _matrix(values: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """A column of equally long binary values as rows of numbers."""
    return np.frombuffer(b"".join(x.as_buffer() for x in values), dtype=dtype).reshape(len(values), -1)


def _links(crowds: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) that tie together the documents of each crowd (id, component) that are similar enough."""
    # Crowds grow with the documents, so they are never broadcast.
    texts = store(docs.select("doc_id", "text").join(
        crowds.select(F.col("id").alias("doc_id"), F.col("component").alias("crowd")).hint("merge"), "doc_id"), "texts")
    size = F.sum(F.octet_length("text") + ROW_BYTES)
    first = F.max(F.when(F.col("doc_id") == F.col("crowd"), F.col("text")))
    # Stored, so Spark knows its size and sends it to the texts while it is small.
    heads = store(texts.groupBy("crowd").agg(F.ceil(size / PART_BYTES).cast("int").alias("parts"), first.alias("first")), "crowds")
    sets = texts.join(heads, "crowd").mapInArrow(
        _differences, "crowd long, id long, parts int, n long, shared long, n_first long, difference binary")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: (F.col("parts") == 1) | (part != F.col("own")))
    met = sets.withColumn("own", own).withColumn("other", F.explode(others))
    return (met.withColumns({"left": F.least("own", "other"), "right": F.greatest("own", "other")}).drop("parts", "own", "other")
            .groupBy("crowd", "left", "right").applyInArrow(_similar, "a long, b long"))


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shingle set as its size, what it shares with the crowd's first set, and the shingles only one of them has."""
    for batch in batches:
        for at, texts in text_slices(batch["text"]):
            part = batch.slice(at, len(texts))
            firsts = part["first"].dictionary_encode()
            of = [s for _, t in text_slices(firsts.dictionary) for s in Words(t, lower=True).shingle_sets(SHINGLE_WORDS)]
            sets = Words(texts, lower=True).shingle_sets(SHINGLE_WORDS)
            first = [of[i] for i in firsts.indices.to_numpy()]
            only = [np.setxor1d(s, f, assume_unique=True) for s, f in zip(sets, first)]
            n, n_first, apart = (np.array([len(s) for s in each], dtype=np.int64) for each in (sets, first, only))
            yield pa.RecordBatch.from_arrays(
                [part["crowd"], part["doc_id"], part["parts"], pa.array(n), pa.array((n + n_first - apart) // 2), pa.array(n_first),
                 pa.array([x.tobytes() for x in only], type=pa.binary())],
                names=["crowd", "id", "parts", "n", "shared", "n_first", "difference"])


def _similar(rows: pa.Table) -> pa.Table:
    """Links that tie together the similar documents of one or two parts of a crowd."""
    n, shared, n_first, ids = (rows[c].to_numpy() for c in ("n", "shared", "n_first", "id"))
    both = shared[:, None] + shared - n_first + _in_common([np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in rows["difference"]])
    a, b = np.nonzero(100 * both >= MIN_PERCENT * (n[:, None] + n - both))
    return pa.Table.from_batches([stars(ids[a], ids[b])])


def _in_common(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common, as a square matrix; its diagonal means nothing."""
    size = len(sets)
    owner = np.repeat(np.arange(size), [len(s) for s in sets])
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    often = times[value] > OFTEN
    rare_owner, rare = owner[~often], value[~often]
    both = np.zeros(size * size, dtype=np.int64)
    for apart in range(1, OFTEN):
        same = rare[apart:] == rare[:-apart]
        if not same.any():
            break
        both += np.bincount(rare_owner[:-apart][same] * size + rare_owner[apart:][same], minlength=size * size)
    both = both.reshape(size, size)
    both += both.T.copy()
    column = np.cumsum(times > OFTEN) - 1
    owner, column = owner[often], column[value[often]]
    for at in range(0, column.max(initial=-1) + 1, 4096):
        part = slice(*np.searchsorted(column, [at, at + 4096]))
        held = np.zeros((size, 4096), dtype=np.float32)
        held[owner[part], column[part] - at] = 1
        both += (held @ held.T).astype(np.int64)
    return both
