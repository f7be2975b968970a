"""Targets against step-by-step resharing, and what the mix takes, on rows made up for the test."""

import random

from corpus_pipeline import mix_by_source
from greenledger.llm.mixing import mix_sources


def by_hand(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values())
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] > 3 * sizes[s]}
        if not over:
            return target | {s: share * weight[s] for s in free}
        target |= {s: 3 * sizes[s] for s in over}
        left, free = left - sum(3 * sizes[s] for s in over), free - over
    return target


def test_sources_reach_their_targets(spark):
    rng = random.Random(1)
    rows = []
    for i in range(3000):
        source = rng.choice(["a", "a", "a", "a", "b", "b", "c", "c", "c", "é", "f", None])
        words = 0 if source == "f" and rng.random() < 0.9 else rng.randrange(1, 60)
        rows.append((i, source, rng.choice(["x ", "é\n\t"]) * words or rng.choice([None, " "]), 5))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    got = {r.doc_id: r for r in mix_sources(docs).collect()}
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for i, source, text, _ in rows:
        r = got[i]
        assert r.size == len((text or "").split()) and r.taken == r.copies * r.size and 0 <= r.copies <= 3
        sizes[source] = sizes.get(source, 0) + r.size
        taken[source] = taken.get(source, 0) + r.taken
    expected = by_hand(sizes)
    for i, source, _, _ in rows:
        assert got[i].source_size == sizes[source] and abs(got[i].target - expected[source]) < 1e-6 * expected[source]
    assert all(abs(taken[s] - expected[s]) <= 60 for s in sizes)
    again = {r.doc_id: r.taken for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {i: r.taken for i, r in got.items()}


def test_every_document_has_the_same_chance(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], "w " * (1 + i % 7)) for i in range(4000)], "doc_id long, source string, text string")
    rate = {}
    for r in mix_sources(docs, seed=4).collect():
        rate.setdefault((r.doc_id % 2, r.size), []).append(r.copies)
    for (source, _), copies in rate.items():
        assert abs(sum(copies) / len(copies) - (2 / 3, 4 / 3)[source]) < 0.1


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, source string, text string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    got = mix_sources(spark.createDataFrame([(1, "a", "x y"), (1, "a", "x y"), (None, None, None)], schema)).collect()
    assert sorted((r.doc_id or 0, r.size, r.taken) for r in got) == [(0, 0, 0), (1, 2, 2), (1, 2, 2)]


def test_mixed_documents_without_or_with_repeated_ids(spark):
    rows = [(None, "a", f"x y {i}") for i in range(5)] + [(1, "a", f"u v {i}") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mix_by_source(spark, docs, "")
    assert got.columns == ["doc_id", "source", "text", "copies"]
    assert sorted((r.text, r.copies) for r in got.collect()) == sorted((text, 1) for _, _, text in rows)
