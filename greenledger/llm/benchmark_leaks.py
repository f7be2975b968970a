"""Documents that hold benchmark items, also with other numbers, names or units filled in.

Texts are reduced to templates: numbers, names and units become placeholders of their type. Equal template
windows of documents and items are joined by hash, and the values behind the placeholders must match one to
one: a question whose every 12 became a 15 is still the same question, one where two equal numbers became
different ones is not. Beside the templates, windows are compared word by word in lower case, so a verbatim copy
is found however it is capitalised. Windows with few fixed words count only if they are verbatim.

Documents only send windows that some item has. The items' window hashes go to the tasks in blocks of a fixed
size, one pass over the documents each; a benchmark of usual size is one block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenledger.llm.words import NOT_LETTERS, Words, text_slices
from greenledger.session import store

WINDOW = 8
#: Words besides placeholders that a template window needs.
MIN_FIXED = 4
#: Share of an item's windows that a document must hold.
MIN_SHARE = 0.3
BLOCK_HASHES = 1 << 20

UNITS = """
    percent dollar dollars cent cents euro euros pound pounds
    second seconds minute minutes hour hours day days week weeks month months year years
    mm cm m km inch inches foot feet yard yards mile miles metre metres meter meters
    mg g kg gram grams kilogram kilograms ounce ounces ton tons
    ml l litre litres liter liters gallon gallons
""".split()

_UNIT_HASHES = Words(pa.array([" ".join(UNITS)])).hashes
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (1, 2, 3))
_FILTER_BITS = 20


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Which documents of `docs` (doc_id, text) hold which items of `benchmark` (item_id, text).

    Returns doc_id, item_id and share, the share of the item's windows that the document holds, for shares of
    at least `min_share`. A window weighs the less, the more items have it, so a preamble that all items of a
    benchmark begin with does not tell for any of them. Case and punctuation do not matter. An item of fewer
    than eight words is one window as a whole. Null texts and texts without words match nothing. Of items with the same text the smallest
    item_id stands for all. Rows with the same doc_id count as one document. Other columns are ignored.
    """
    schema = "id long, place int, size int, key long, slots array<long>"
    items = benchmark.where("item_id is not null").groupBy("text").agg(F.min("item_id").alias("id"))
    windows = store(items.select("id", "text").mapInArrow(lambda b: _windows(b, None, range(1, WINDOW + 1)), schema), "item-windows")
    weights = windows.groupBy("key").agg((1 / F.count_distinct("id")).alias("weight"))
    # A place with a template weighs as much as that, not as its verbatim window.
    places = windows.join(weights, "key").groupBy("id", "place").agg(F.max_by("weight", F.size("slots")).alias("weight"))
    places = places.withColumn("weight", F.col("weight") / F.sum("weight").over(Window.partitionBy("id")))
    reached = F.sum("weight").over(Window.partitionBy("id").orderBy("weight", "place"))
    item = store(windows.join(places.withColumn("reached", reached), ["id", "place"]).select(
        F.col("id").alias("item_id"), F.col("place").alias("item_place"), "size", "key", F.col("slots").alias("item_slots"), "weight", "reached"), "items")
    sizes = [r["size"] for r in item.select("size").distinct().collect()]

    blocks = -(-item.count() // BLOCK_HASHES) or 1
    texts = docs.where("doc_id is not null").select(F.col("doc_id").alias("id"), "text")
    found = None
    for block in range(blocks):
        rows = item.where(F.pmod("key", F.lit(blocks)) == block).select("key").distinct().toPandas()
        keys = np.sort(rows["key"].to_numpy(dtype=np.int64).view(np.uint64))
        part = texts.mapInArrow(lambda b, keys=keys: _windows(b, keys, sizes), schema).drop("size")
        found = part if found is None else found.union(part)
    found = store(found, "found-windows")

    # The commonest windows of an item cannot reach the share alone, so every match also holds another one.
    telling = item.where(F.col("reached") > min_share - 1e-6).select("key", "item_id")
    likely = found.select("id", "key").distinct().join(telling, "key").select("id", "item_id").distinct()

    # An occurrence is what lies at one distance from the item's own places.
    met = likely.join(item, "item_id").join(found, ["id", "key"]).withColumn("apart", F.col("place") - F.col("item_place"))
    occurrences = met.groupBy("id", "item_id", "apart").agg(
        F.array_distinct(F.flatten(F.collect_list(F.arrays_zip("item_slots", "slots")))).alias("values"),
        F.collect_list(F.struct("item_place", "weight", (F.size("slots") == 0).alias("verbatim"))).alias("windows"))
    one_to_one = ((F.size("values") == F.size(F.array_distinct("values.item_slots")))
                  & (F.size("values") == F.size(F.array_distinct("values.slots"))))
    held = (occurrences.select("id", "item_id", one_to_one.alias("one_to_one"), F.explode("windows").alias("w"))
            .where("one_to_one or w.verbatim").select("id", "item_id", "w.item_place", "w.weight").distinct())
    return (held.groupBy(F.col("id").alias("doc_id"), "item_id").agg(F.sum("weight").alias("share"))
            .where(F.col("share") > min_share - 1e-9))


def _windows(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None, sizes: Iterable[int]) -> Iterator[pa.RecordBatch]:
    """Verbatim windows, without slots, and template windows with the values of their placeholders.

    With `wanted`, all windows of these sizes that have such a key; without, those of WINDOW words, and each
    shorter text as a whole.
    """
    if wanted is not None:
        likely = np.zeros(1 << _FILTER_BITS, dtype=bool)
        likely[wanted >> np.uint64(64 - _FILTER_BITS)] = True
    for batch in batches:
        for at, texts in text_slices(batch["text"]):
            words = Words(texts, lower=True, separators=NOT_LETTERS)
            kinds = _placeholders(words)
            lengths = np.diff(words.bounds)
            filled = np.concatenate([[0], np.cumsum(kinds > 0)])
            for size, template in product(sizes, (False, True)):
                first, keys = words.windows(size, np.where(kinds > 0, kinds, words.hashes) if template else None)
                if wanted is not None:
                    near = np.flatnonzero(likely[keys >> np.uint64(64 - _FILTER_BITS)])
                    near = near[np.isin(keys[near], wanted)]
                    first, keys = first[near], keys[near]
                text = words.text_of_word()[first]
                n_slots = filled[first + size] - filled[first]
                taken = (n_slots > 0) & (size - n_slots >= MIN_FIXED) if template else np.ones(len(first), dtype=bool)
                if wanted is None and size < WINDOW:
                    taken &= lengths[text] == size
                first, keys, text = first[taken], keys[taken], text[taken]
                spans = first[:, None] + np.arange(size)
                open_ = (kinds[spans] > 0) & template
                cuts = np.concatenate([[0], np.cumsum(open_.sum(axis=1))]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "id": batch["id"].slice(at, len(texts)).take(pa.array(text)),
                    "place": pa.array((first - words.bounds[:-1][text]).astype(np.int32)),
                    "size": pa.array(np.full(len(first), size, dtype=np.int32)),
                    "key": pa.array(keys.view(np.int64)),
                    "slots": pa.ListArray.from_arrays(pa.array(cuts), pa.array(words.hashes[spans[open_]].view(np.int64)))})


def _placeholders(words: Words) -> np.ndarray:
    """The type of value that each word is: a number, a unit after one, a name within a sentence, or 0."""
    if not len(words.hashes):
        return np.empty(0, dtype=np.uint64)
    data = words.data
    kinds = np.zeros(len(words.hashes), dtype=np.uint64)
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    number = digits[words.ends] - digits[words.starts] == words.ends - words.starts
    stops = np.concatenate([[0], np.cumsum(np.isin(data, np.frombuffer(b".!?:\n\"", dtype=np.uint8)))])
    inside = np.zeros(len(kinds), dtype=bool)
    inside[1:] = stops[words.starts[1:]] == stops[words.ends[:-1]]
    inside[words.bounds[:-1][np.diff(words.bounds) > 0]] = False
    initial = data[words.starts]
    kinds[inside & (initial >= 65) & (initial <= 90)] = _NAME
    unit = np.isin(words.hashes, _UNIT_HASHES)
    unit[1:] &= number[:-1]
    unit[0] = False
    kinds[unit] = _UNIT
    kinds[number] = _NUMBER
    return kinds
