"""The quality model's accuracy on texts that it has not seen; all texts are made up for the test."""

import random

from greenledger.llm.quality import fit_quality_model, score_quality


def made_up(rng, good):
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 90))]
    if good:
        return " ".join(words).capitalize() + "."
    return rng.choice([lambda: " | ".join(words), lambda: "!! ".join(words).upper(), lambda: " ".join(f"{w} {w}" for w in words)])()


def test_accuracy_on_unseen_texts(spark):
    rng = random.Random(0)
    good = [rng.random() < 0.8 for _ in range(900)]
    docs = spark.createDataFrame([(i, made_up(rng, g), 7.0) for i, g in enumerate(good)] + [(900, None, 1.0), (901, "", 1.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(good[i])) for i in range(500)] + [(None, 1), (3, None), (5000, 0)], "doc_id long, quality int")
    got = {r.doc_id: r for r in score_quality(docs, fit_quality_model(docs, labels)).collect()}
    assert len(got) == 902 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    assert sum(got[i].predicted == good[i] for i in range(500, 900)) >= 396
    assert got[900].score == got[901].score


def test_missing_class_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, fit_quality_model(docs, none)).collect()] == [0.5, 0.5]
    ones = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    assert min(r.score for r in score_quality(docs, fit_quality_model(docs, ones)).collect()) > 0.9
    assert score_quality(docs.limit(0), fit_quality_model(docs, ones)).count() == 0
