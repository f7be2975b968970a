"""Benchmark items found in documents, on questions made up for the test."""

import numpy as np

from greenledger.llm.benchmark_leaks import find_benchmark_items

QUESTION = "When Tom has 12 apples and gives 5 of them to his friend Anna, who already owns 5 pears, how many apples are left after 3 days?"


def found(spark, docs, items):
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string, id int") if docs else spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    return {(r.doc_id, r.item_id): round(r.share, 3) for r in find_benchmark_items(docs, items).collect()}


def test_copies_and_new_parameters(spark):
    words = [f"w{i}x" for i in range(400)]
    refilled = (QUESTION.replace("Tom", "Kim").replace("Anna", "Lee").replace("12", "40").replace("5", "7").replace("days", "weeks"))
    torn = refilled.replace("7 pears", "8 pears").replace("7 of", "9 of")
    docs = [(1, " ".join(words) + "\n" + QUESTION + " " + " ".join(words), "a", 1), (2, refilled.upper().lower() + " ok", "a", 1),
            (3, f"So. {refilled} Yes.", "a", 1), (4, " ".join(words), "a", 1), (5, None, "a", 1), (6, "", None, None),
            (7, QUESTION[:60], "a", 1), (None, QUESTION, "a", 1), (8, torn, "a", 1), (8, torn, "a", 1)]
    got = found(spark, docs, [(1, QUESTION), (4, QUESTION), (2, "too short to tell"), (3, None), (None, QUESTION + " b")])
    assert got[1, 1] == got[3, 1] == 1.0
    assert {k for k, share in got.items() if share == 1.0} == {(1, 1), (3, 1)}
    assert not {d for d, _ in got} & {4, 5, 6, None}
    assert got.get((8, 1), 0) < 1


def test_short_items_and_items_full_of_values(spark):
    names = "On May 3 1999 Ann Lee met Bob Ray in Rome and Kim Poe in Oslo"
    items = [(1, "What is the capital of France?"), (2, names)]
    docs = [(1, "He asked: what is the capital of France? Nobody knew.", "", 0), (2, f"It is said. {names}.", "", 0),
            (3, "The capital of France is large.", "", 0), (4, "On Jun 4 2001 Joe Fox met Tim Orr in Bonn and Pia Koh in Kyiv", "", 0)]
    got = found(spark, docs, items)
    assert got[1, 1] == got[2, 2] == 1.0 and {d for d, _ in got} == {1, 2}


def test_verbatim_copies_in_any_case(spark):
    docs = [(i, text, "", 0) for i, text in enumerate([QUESTION.upper(), QUESTION.title(), QUESTION.lower()])]
    assert found(spark, docs, [(1, QUESTION)]) == {(i, 1): 1.0 for i in range(3)}


def test_empty_tables(spark):
    assert found(spark, [], [(1, QUESTION)]) == {}
    assert found(spark, [(1, QUESTION, "", 0)], []) == {}


def test_wording_shared_by_many_items(spark):
    asked = lambda a, b: f"a train leaves the old station with {a} people and at every stop {b} more of them get on"
    preamble = "read the short story below with care and then choose the one answer that fits it best "
    own = [" ".join(f"n{i}o{j}x" for j in range(16)) for i in range(40)]
    items = [(i, asked(100 + i, 300 + i)) for i in range(40)] + [(100 + i, preamble + text) for i, text in enumerate(own)]
    docs = [(1, f"so {asked(777, 888)} and {asked(555, 444)}", "a", 1), (2, preamble + "nothing else here", "a", 1), (3, own[7], "a", 1)]
    assert set(found(spark, docs, items)) == {(1, i) for i in range(40)} | {(3, 107)}
