"""Exact nearest vectors against all products computed by hand."""

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from greenledger.llm import nearest
from greenledger.llm.nearest import top_inner_products


def test_matches_all_products(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(24)], "x") for i in range(700)]
    rows += [(i, rows[7][1], "x") for i in range(700, 760)]
    rows += [(800, None, "x"), (850, [1.0, None], "x"), (900, [math.nan], "x"), (950, [math.inf] * 24, "x"), (1000, [], "x"), (1050, [2.0] * 3, None), (None, [1.0], "")]
    got = {}
    for r in top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string"), F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    single = {r.vec_id: r.embedding for r in spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string").collect()}
    whole = {i: [math.floor(256 * x) for x in v] for i, v in single.items()
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        assert sorted(got.pop(q)) == [(k, i, -s) for k, (s, i) in enumerate(scores, 1)]
    assert not got


def test_few_and_no_rows(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = top_inner_products(table([(0, [1.0]), (1, [1e9]), (2, [-3.0])]), F.col("vec_id") == 0).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in got] == [(1, 1, 256 * 256 * 10**9), (2, 2, -3 * 65536)]
    assert top_inner_products(table([]), F.lit(True)).count() == 0


def test_most_vectors_drop_out_before_the_last_step(monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 64))
    vectors = pa.array((centres[rng.integers(0, 40, 12000)] + 0.05 * rng.normal(size=(12000, 64))).tolist())
    table = pa.table({"vec_id": pa.array(range(12000)), "embedding": vectors})
    left, reaching = [], nearest._reaching

    def counted(queries, query_rests, by_dimension, rests, cuts, least):
        left.append(len(reaching(queries, query_rests, by_dimension, rests, cuts[:-1], least)[0]) / by_dimension.shape[1])
        return reaching(queries, query_rests, by_dimension, rests, cuts, least)

    monkeypatch.setattr(nearest, "_reaching", counted)
    groups = nearest.QueryGroups(table.slice(0, 400))
    list(nearest._search(iter(table.to_batches(max_chunksize=2048)), groups, 5))
    assert np.mean(left[len(groups.rows):]) < 0.3
