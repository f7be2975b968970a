"""Licence search against plain word-by-word search, on texts made up for the test."""

import random
import re

import numpy as np
import pyarrow as pa

from greenledger.llm.licence_texts import NAMES, TEXTS
from greenledger.llm.licences import Automaton, find_licences
from greenledger.llm.words import NOT_LETTERS, Words


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places(text):
    own = words(text)
    return sorted((i, " ".join(name)) for name in map(words, NAMES) for i in range(len(own)) if own[i : i + len(name)] == name)


def test_names_match_plain_search(spark):
    rng = random.Random(4)
    parts = ["MIT", "License", "license,", "Apache", "GNU General Public", "general", "public", "Lesser", "\n", "é", "mit-license", "CC BY-NC 4.0", "Licensed under", "x"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += [None, "", " ,.", "license " * 30000 + "mit license", "MIT License"]
    docs = spark.createDataFrame([(i if i % 5 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, matches string")
    got = sorted(((r.doc_id or 0, r.n_words, [(m.start, m.template) for m in r.matches if m.share == 1 and " " in m.template]) for r in find_licences(docs).collect()), key=str)
    assert got == sorted(((i if i % 5 else 0, len(words(t)), places(t)) for i, t in enumerate(texts)), key=str)


def test_longest_runs_match_plain_search():
    templates = {"a": "one two three one two four", "b": "two three five one"}
    automaton = Automaton({"three one": "n"}, templates)
    held = {tuple(t[i:j]) for t in [*map(str.split, templates.values()), ["three", "one"]] for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    rng = random.Random(1)
    texts = [" ".join(rng.choice("one two three four five six".split()) for _ in range(rng.randrange(50))) for _ in range(40)]
    _, lengths = automaton.run(Words(pa.array(texts), lower=True, separators=NOT_LETTERS))
    want = [max((n for n in range(1, i + 2) if tuple(t[i + 1 - n : i + 1]) in held), default=0) for t in map(str.split, texts) for i in range(len(t))]
    assert np.array_equal(lengths, want)


def test_changed_texts_are_spans_and_parts_of_them_are_not(spark):
    mit, bsd = words(TEXTS["mit"]), words(TEXTS["bsd"])
    changed = mit[:30] + ["kindly"] + mit[32:]
    rows = [(1, " ".join(["intro"] * 7 + changed)), (2, " ".join(mit[:20])), (3, " ".join(mit + ["x"] * 50 + bsd)), (4, " ".join(mit[::-1]))]
    got = {r.doc_id: [(m.template, m.start, m.words, round(m.share, 2)) for m in r.matches] for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [("mit", 7, len(changed), round(1 - 2 / len(mit), 2))], 2: [], 4: [],
                   3: [("mit", 0, len(mit), 1.0), ("bsd", len(mit) + 50, len(bsd), 1.0)]}


def test_empty_table(spark):
    assert find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
