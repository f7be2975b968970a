"""Hard negatives against all products computed by hand."""

import math
import random

import pytest
from pyspark.sql import functions as F

from greenledger.llm import hard_negatives as module

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def by_hand(rows, positives=5, negatives=5):
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, a, own in whole:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, v, label in whole if i != anchor)
        for p, positive, _ in [x for x in scored if x[2] == own][:positives]:
            fitting = [x for x in scored if x[2] != own and 80 * -p <= 100 * -x[0] <= 100 * -p][:negatives]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fitting, 1)]
    return sorted(out)


@pytest.mark.parametrize("small_blocks", [False, True])
def test_matches_all_products(spark, monkeypatch, small_blocks):
    if small_blocks:
        for name, value in (("ANCHOR_BLOCK", 20), ("STEP", 7), ("VECTORS_AT_ONCE", 50)):
            monkeypatch.setattr(module, name, value)
    rng = random.Random(6)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(9)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in centres[i % 9]], (i % 9 + (rng.random() < 0.3)) % 5, "x") for i in range(600)]
    rows += [(i, rows[20][1], i % 2, "x") for i in range(600, 680)]
    rows += [(700, None, 1, ""), (710, [1.0, None], 1, ""), (720, [math.nan] * 12, 1, ""), (730, [math.inf] * 12, 1, ""), (740, [1.0], None, ""),
             (None, [1.0] * 12, 1, ""), (750, [], 1, ""), (760, [2.0] * 3, 2, ""), (770, [0.0] * 12, 3, "")]
    got = module.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == by_hand(rows)


def test_most_vectors_are_never_compared_where_neighbours_are_clear(monkeypatch):
    import numpy as np
    import pyarrow as pa
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 32))
    of = rng.integers(0, 20, 4000)
    vectors = centres[of] + rng.normal(size=(4000, 32)) * 0.05
    table = pa.table({"vec_id": pa.array(range(4000)), "embedding": pa.array(vectors.tolist()), "label": pa.array(of)})
    anchors = module.AnchorGroups(table.slice(0, 200))
    compared, matching = [], module._matching
    monkeypatch.setattr(module, "_matching", lambda *args: (compared.append(len(args[2]) * len(args[6])), matching(*args))[1])
    list(module._walked(iter(table.to_batches()), anchors, module.Wanted(np.arange(200), same_label=True), 5))
    assert sum(compared) < 0.2 * 200 * 4000


def test_empty_table(spark):
    assert module.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
