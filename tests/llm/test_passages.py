"""Repeated passages against a brute-force version, on texts made up for the test."""

import random
import re
from collections import Counter

from greenledger.llm.passages import remove_repeated_passages


def by_hand(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(i, i + window)}
        out.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("éa b c dd ee ff g".split()) + str(rng.randrange(50))
    passage = [word() for _ in range(60)]
    texts = [None, "", "  \n", "one", " ".join(passage[:35]), " ".join(passage[5:39]), "same " * 80]
    for _ in range(60):
        own = [word() for _ in range(rng.randrange(90))]
        a, n, at = rng.randrange(30), rng.randrange(20, 60), rng.randrange(len(own) + 1)
        own[at:at] = passage[a : a + n] * rng.randrange(3)
        texts.append(rng.choice([" ", "\n", " \t "]).join(own))
    texts += [texts[-1], " ".join(word() for _ in range(3000))]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, block int")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs).collect()}
    assert [got[i] for i in range(len(texts))] == by_hand(texts, 35)


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(40)))
    rows = [(1, text), (1, text), (None, "a b"), (2, None)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 2, 0), (1, 40, 40), (1, 40, 40), (2, 0, 0)]
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
