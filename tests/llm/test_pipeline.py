"""Stages of the corpus pipeline and the whole of it, on documents made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", None, "x") for i, t in rows], SCHEMA.replace("_row", "extra"))


def told(seed, n=60):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def test_one_row_of_each_group_stays_also_without_ids(spark):
    rows = [(None, told(1))] * 4 + [(5, told(2))] * 3 + [(6, told(3)), (7, told(3) + " more"), (None, None), (8, ""), (8, "")]
    docs = documents(spark, rows)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted(
        [(0, told(1)), (5, told(2)), (6, told(3)), (0, ""), (8, ""), (8, "")])


def test_benchmark_items_are_found_without_ids(spark, scratch):
    item = "How many of the twelve red boats left the old harbour before the storm came in from the north"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, [(None, f"{told(4)} {item} {told(5)}"), (None, told(6)), (3, None)])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert sorted(r.text or "" for r in kept.collect()) == ["", told(6)]


def test_whole_pipeline(spark, scratch):
    rng = random.Random(9)
    good = lambda: " ".join(rng.choice("the river house stood near a quiet green field where people worked all day".split()) + str(rng.randrange(40)) for _ in range(80))
    bad = lambda: " ".join(rng.choice("buy cheap click now free win".split()) + str(rng.randrange(40)) for _ in range(80))
    texts = [(i, good() if i % 4 else bad()) for i in range(400)]
    texts += [(1000 + i, texts[1][1]) for i in range(20)]
    documents(spark, texts).drop("extra").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, texts[2][1])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, scratch)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "copies"]
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(ids) == [i for i in range(400) if i % 4 and i != 2]
